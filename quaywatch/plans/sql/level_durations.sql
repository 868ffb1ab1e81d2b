-- uses: level_history, runs
WITH clipped AS (
    SELECT *, epoch_us(coalesce(valid_to, as_of)) - epoch_us(greatest(valid_from, as_of - INTERVAL 168 HOUR))
        AS inside_us,
           congestion_level IS DISTINCT FROM lag(congestion_level) OVER (PARTITION BY port_code ORDER BY valid_from)
               AS turns
    FROM level_history, runs
), numbered AS (
    SELECT *, count_if(turns) OVER (PARTITION BY port_code ORDER BY valid_from) AS spell FROM clipped
), spells AS (
    SELECT port_code, congestion_level, spell, sum(inside_us) AS spell_us FROM numbered WHERE inside_us > 0 GROUP BY ALL
)
SELECT port_code, congestion_level, sum(spell_us) / 3600000000 AS hours,
       max(spell_us) / 3600000000 AS longest_spell_hours
FROM spells GROUP BY ALL
