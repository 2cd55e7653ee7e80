"""Reference DuckDB SQL for the exact data quality reports, run against the stored tables."""

from heatfeat.features.plain_sql import (
    ADDITION_FEATURES,
    BLOW_SAMPLES,
    BLOWS,
    FEATURE_ROLES,
    FEATURE_VALUES,
    GAS_FEATURES,
    HEAT_ENDS,
    OPERATION_FEATURES,
    SCREENED_TARGETS,
    TARGETS,
    stddev_sql,
)
from heatfeat.schemas import ENTITY_SCHEMAS

_STORED_TABLES = {
    **{
        name: name
        for name in ("plavki", "chugun", "chronom", "sip", "lom", "gas", "produv")
    },
    "target_train": "(SELECT *, 'train' AS dataset FROM target_train)",
    "sample_submission": "(SELECT *, 'test' AS dataset FROM sample_submission)",
}

TABLE_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, dataset, count(*) AS row_count, count(DISTINCT nplv) AS heats,
           count(*) - count(DISTINCT whole_row) AS repeated_rows,
           count(*) FILTER ({" IS NULL OR ".join(ENTITY_SCHEMAS[name].names)} IS NULL) AS incomplete_rows,
           count(*) FILTER (recorded IS NULL) AS orphan_rows
    FROM {rows} whole_row
    LEFT JOIN (SELECT DISTINCT dataset, nplv, true AS recorded FROM plavki) USING (dataset, nplv)
    GROUP BY dataset
    """ for name, rows in _STORED_TABLES.items())

REPEATED_HEAT_RECORDS = f"""
SELECT dataset, nplv, target_rows, plavki_rows, chugun_rows, conflicting,
       target_rows * greatest(plavki_rows, 1) * greatest(chugun_rows, 1) AS static_rows
FROM (
    SELECT dataset, nplv, max(versions) > 1 AS conflicting,
           max(if(source = 'target', copies, 0)) AS target_rows,
           max(if(source = 'plavki', copies, 0)) AS plavki_rows,
           max(if(source = 'chugun', copies, 0)) AS chugun_rows
    FROM (
        SELECT 'target' AS source, dataset, nplv, count(*) AS copies, count(DISTINCT it) AS versions
        FROM ({TARGETS}) it GROUP BY ALL
        UNION ALL
        SELECT 'plavki', dataset, nplv, count(*), count(DISTINCT it) FROM plavki it GROUP BY ALL
        UNION ALL
        SELECT 'chugun', dataset, nplv, count(*), count(DISTINCT it) FROM chugun it GROUP BY ALL
    )
    GROUP BY dataset, nplv
    HAVING max(copies) > 1
)
"""

CUTOFF_AUDIT = f"""
SELECT table_name, dataset,
       CASE WHEN known_at IS NULL THEN 'no_time'
            WHEN ends.nplv IS NULL THEN 'no_heat'
            WHEN heat_end IS NULL THEN 'no_end'
            WHEN known_at >= heat_end THEN 'late'
            ELSE 'kept' END AS verdict,
       count(*) AS row_count, count(DISTINCT logs.nplv) AS heats
FROM (
    SELECT 'chronom' AS table_name, dataset, nplv, vr_kon AS known_at FROM chronom
    UNION ALL SELECT 'sip', dataset, nplv, dat_otd FROM sip
    UNION ALL SELECT 'gas', dataset, nplv, gas_time FROM gas
) logs
LEFT JOIN ({HEAT_ENDS}) ends USING (dataset, nplv)
GROUP BY ALL
"""

MISFILED_ROWS = " UNION ALL ".join(f"""
    SELECT '{log}' AS table_name, dataset, nplv,
           if(dataset = 'train', 'test', 'train') AS recorded_in, count(*) AS row_count
    FROM {log} ANTI JOIN plavki USING (dataset, nplv)
    WHERE nplv IN (SELECT nplv FROM plavki)
    GROUP BY ALL
    """ for log in ("chronom", "sip", "gas", "produv"))

NEAR_MISS_NAMES = r"""
WITH texts AS (
    SELECT 'sip' AS table_name, dataset, nmsyp AS text, count(*) AS row_count FROM sip GROUP BY ALL
    UNION ALL SELECT 'chronom', dataset, nop, count(*) FROM chronom GROUP BY ALL
    UNION ALL SELECT 'sip', NULL, unnest(['Уголь ТО', 'ФЛЮМАГ', 'изв_ЦОИ', 'Флюс ФОМИ']), NULL
    UNION ALL SELECT 'chronom', NULL, unnest([
        'Продувка', 'Нагрев лома', 'Полусухое торкрет.', 'Слив шлака', 'Наведение гарнисажа',
        'Обрыв горловины', 'Отсутствие O2', 'Отсутствие чугуна', 'Неиспр.', 'Ожидание',
        'Замер положения фурм'
    ]), NULL
), folded AS (
    SELECT *, regexp_replace(
        translate(lower(text), 'abcehkmoptxy0', 'авсенкмортхуо'), '[^\pL\pN]', '', 'g'
    ) AS letters
    FROM texts
)
SELECT table_name, logged.dataset, logged.text AS logged_name, wanted.text AS resembles,
       logged.row_count
FROM folded logged JOIN folded wanted USING (table_name)
WHERE logged.dataset IS NOT NULL AND wanted.dataset IS NULL AND if(
    wanted.text IN ('Неиспр.', 'Ожидание'),
    starts_with(logged.letters, wanted.letters) AND NOT starts_with(logged.text, wanted.text),
    logged.letters = wanted.letters AND logged.text <> wanted.text
)
"""

GAS_OUTAGES = """
WITH heats AS (
    SELECT dataset, nplv, max(plavka_vr_kon) AS ended,
           if(min(plavka_vr_nach) < ended, min(plavka_vr_nach), NULL) AS started
    FROM plavki GROUP BY dataset, nplv HAVING ended IS NOT NULL
), instants AS (
    SELECT dataset, nplv, epoch_us(gas_time) AS instant FROM gas JOIN heats USING (dataset, nplv)
    WHERE gas_time < ended AND (started IS NULL OR started <= gas_time)
    UNION SELECT dataset, nplv, epoch_us(started) FROM heats WHERE started IS NOT NULL
    UNION SELECT dataset, nplv, epoch_us(ended) FROM heats
)
SELECT dataset, nplv, count(*) AS outages, max(secs) AS longest_sec, sum(secs) AS silent_sec,
       coalesce(sum(secs) / max(span), 1) AS silent_share
FROM (
    SELECT dataset, nplv,
           (instant - lag(instant) OVER (heat ORDER BY instant)) / 1e6 AS secs,
           (max(instant) OVER heat - min(instant) OVER heat) / 1e6 AS span
    FROM instants
    WINDOW heat AS (PARTITION BY dataset, nplv)
)
WHERE secs > 90 OR span = 0
GROUP BY dataset, nplv
"""

OVERLAPPING_BLOWS = f"""
WITH blows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS blow_no FROM ({BLOWS})
), pairs AS (
    SELECT dataset, nplv, count(*) AS overlapping_pairs
    FROM blows one JOIN blows other USING (dataset, nplv)
    WHERE one.blow_no < other.blow_no
      AND one.vr_nach <= other.vr_kon AND other.vr_nach <= one.vr_kon
    GROUP BY ALL
), doubled AS (
    SELECT dataset, nplv, sample_no
    FROM (SELECT *, row_number() OVER () AS sample_no FROM gas) JOIN blows USING (dataset, nplv)
    WHERE gas_time BETWEEN vr_nach AND vr_kon
    GROUP BY dataset, nplv, sample_no
    HAVING count(*) > 1
)
SELECT dataset, nplv, blows, overlapping_pairs, count(sample_no) AS doubled_samples
FROM pairs
JOIN (SELECT dataset, nplv, count(*) AS blows FROM blows GROUP BY ALL) USING (dataset, nplv)
LEFT JOIN doubled USING (dataset, nplv)
GROUP BY ALL
"""

OUTLIER_HEATS = """
WITH heats AS (
    SELECT dataset, nplv, round_even(micros / 1e6, 0)::BIGINT AS length_sec,
           coalesce(samples, 0) AS gas_rows
    FROM (
        SELECT dataset, nplv, epoch_us(max(plavka_vr_kon)) - epoch_us(min(plavka_vr_nach)) AS micros
        FROM plavki GROUP BY ALL
    )
    LEFT JOIN (SELECT dataset, nplv, count(*) AS samples FROM gas GROUP BY ALL)
         USING (dataset, nplv)
)
SELECT *,
       coalesce(length_sec <= 0 OR length_sec > 3 * median(length_sec) OVER (), false)
           AS odd_length,
       gas_rows > 3 * median(gas_rows) OVER () AS odd_volume
FROM heats
QUALIFY odd_length OR odd_volume
"""

DAILY_DOWNTIME = """
WITH days AS (
    SELECT vr_nach, vr_kon,
           CASE WHEN starts_with(nop, 'Неиспр.') THEN 'fault'
                WHEN starts_with(nop, 'Ожидание') THEN 'wait'
                WHEN starts_with(nop, 'Отсутствие') THEN 'shortage' END AS cause,
           unnest(range(vr_nach::DATE::TIMESTAMP, vr_kon, INTERVAL 1 DAY)) AS midnight
    FROM chronom
    WHERE vr_nach < vr_kon AND cause IS NOT NULL
)
SELECT midnight::DATE AS shop_day, cause, count(*) AS operations,
       sum(epoch_us(least(vr_kon, midnight + INTERVAL 1 DAY))
           - epoch_us(greatest(vr_nach, midnight))) / 1e6 AS lost_seconds
FROM days
GROUP BY ALL
"""

_SOURCES = {
    "plavki": "plavki",
    "chugun": "chugun",
    "operations": f"({OPERATION_FEATURES})",
    "additions": f"({ADDITION_FEATURES})",
    "gas": f"({GAS_FEATURES})",
    "blow": f"({BLOW_SAMPLES})",
}

FEATURE_COVERAGE = " UNION ALL ".join(f"""
    SELECT dataset, '{source}' AS source, count(*) AS heats, count(covered) AS covered_heats,
           count(covered) / count(*) AS covered_share
    FROM (SELECT DISTINCT dataset, nplv FROM ({SCREENED_TARGETS}) WHERE verdict = 'kept')
    LEFT JOIN (SELECT DISTINCT dataset, nplv, true AS covered FROM {rows}) USING (dataset, nplv)
    GROUP BY dataset
    """ for source, rows in _SOURCES.items())

_UNPIVOTED_FEATURE_VALUES = f"""
(SELECT feature FROM ({FEATURE_ROLES}) WHERE feature_role IN ('float', 'int'))
LEFT JOIN ({FEATURE_VALUES}) USING (feature)
"""

TRAIN_TEST_DRIFT = f"""
SELECT feature,
       count(train) AS train_values,
       count(*) FILTER (dataset = 'train' AND x IS NULL) AS train_nulls,
       count(test) AS test_values,
       count(*) FILTER (dataset = 'test' AND x IS NULL) AS test_nulls,
       avg(train) AS train_mean, avg(test) AS test_mean, {stddev_sql("train")} AS train_std,
       (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM (
    SELECT *, if(dataset = 'train', x, NULL) AS train, if(dataset = 'test', x, NULL) AS test
    FROM {_UNPIVOTED_FEATURE_VALUES}
)
GROUP BY feature
"""

FEATURE_LABEL_CORRELATION = f"""
SELECT label, feature, count(x) AS pairs,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(x, y), NULL)
           AS correlation
FROM (
    SELECT feature, if(dataset = 'train', x, NULL) AS x,
           unnest(['tst', 'c']) AS label, unnest([tst, c]) AS y
    FROM {_UNPIVOTED_FEATURE_VALUES}
)
GROUP BY label, feature
"""
