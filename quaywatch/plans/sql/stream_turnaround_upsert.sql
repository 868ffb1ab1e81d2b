-- uses: vessel_turnaround
SELECT * FROM vessel_turnaround
