"""DuckDB reference queries that compute the streaming jobs' final output from stored tables."""

from heatfeat.features.plain_sql import BLOWS

SAMPLES_IN_BLOWS = f"""
SELECT dataset, nplv, gas_time, t, co, co2, vr_nach, vr_kon
FROM gas JOIN ({BLOWS}) USING (dataset, nplv)
WHERE gas_time BETWEEN vr_nach AND vr_kon
"""

GAS_WINDOWS = """
SELECT dataset, nplv, time_bucket(INTERVAL 5 MINUTE, gas_time) AS window_start,
       count(*) AS samples, avg(t) AS avg_t, max(t) AS max_t, avg(co) AS avg_co, avg(co2) AS avg_co2
FROM (SELECT DISTINCT * FROM gas WHERE gas_time IS NOT NULL)
GROUP BY ALL
"""

LANCE_SESSIONS = """
WITH flowing AS (
    SELECT *, sec > lag(sec) OVER heat + INTERVAL 60 SECOND AS opens
    FROM produv
    WHERE sec IS NOT NULL AND ras > 0
    WINDOW heat AS (PARTITION BY dataset, nplv ORDER BY sec)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY dataset, nplv ORDER BY sec) AS session_no
    FROM flowing
)
SELECT dataset, nplv, min(sec) AS session_start, max(sec) AS session_end, count(*) AS readings,
       avg(ras) AS avg_ras, min(pol) AS min_pol
FROM numbered
GROUP BY dataset, nplv, session_no
"""
