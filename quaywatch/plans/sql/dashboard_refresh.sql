-- uses: current_scores, unresolved_alerts, berth_utilisation_now, active_vessels_longest, kpi_tiles_today
-- uses: score_trend_24h, hourly_arr_dep_today, port_ranking_7d, worst_delayed_7d, live_event_feed, port_choices
SELECT panel, row_count, as_of AS refreshed_at FROM runs, (VALUES
    ('current_scores', (SELECT count(*) FROM current_scores)),
    ('unresolved_alerts', (SELECT count(*) FROM unresolved_alerts)),
    ('berth_utilisation_now', (SELECT count(*) FROM berth_utilisation_now)),
    ('active_vessels_longest', (SELECT count(*) FROM active_vessels_longest)),
    ('kpi_tiles_today', (SELECT count(*) FROM kpi_tiles_today)),
    ('score_trend_24h', (SELECT count(*) FROM score_trend_24h)),
    ('hourly_arr_dep_today', (SELECT count(*) FROM hourly_arr_dep_today)),
    ('port_ranking_7d', (SELECT count(*) FROM port_ranking_7d)),
    ('worst_delayed_7d', (SELECT count(*) FROM worst_delayed_7d)),
    ('live_event_feed', (SELECT count(*) FROM live_event_feed)),
    ('port_choices', (SELECT count(*) FROM port_choices))
) AS panels(panel, row_count)
