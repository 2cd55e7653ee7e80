"""What the feature jobs return, as plain DuckDB SQL over the stored tables.

These statements repeat rows where the jobs carry weights, and join where the jobs sweep. They share
no code with the jobs, so the tests can hold one against the other.
"""

TARGETS = """
SELECT 'train' AS dataset, nplv, tst, c FROM target_train
UNION ALL
SELECT 'test', nplv, tst, c FROM sample_submission
"""

HEAT_ENDS = (
    "SELECT dataset, nplv, max(plavka_vr_kon) AS heat_end FROM plavki GROUP BY ALL"
)

BLOWS = """
SELECT dataset, nplv, vr_nach, vr_kon FROM chronom WHERE nop = 'Продувка' AND vr_nach <= vr_kon
"""

_CHANNELS = ("v", "t", "ar", "co", "co2", "h2", "o2", "n2")
_MICROSECONDS = "(epoch_us(vr_kon) - epoch_us(vr_nach))"
_MINUTES = f"({_MICROSECONDS} // 60000000)"
_SECONDS = f"round_even({_MICROSECONDS} / 1e6, 0)::BIGINT"


def mean(value: str) -> str:
    """The mean, free of rounding dust where all values are equal."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def stddev_sql(value: str) -> str:
    """The sample standard deviation, free of rounding dust where all values are equal."""
    return f"stddev_samp({value}) * sign(max({value}) - min({value}))"


SCREENED_TARGETS = f"""
SELECT *, CASE WHEN nplv = 511135 THEN 'excluded'
               WHEN dataset = 'train' AND (tst IS NULL OR c IS NULL) THEN 'no_label'
               ELSE 'kept' END AS verdict
FROM ({TARGETS})
"""

STATIC_FEATURES = f"""
SELECT *
FROM (SELECT dataset, nplv FROM ({TARGETS}))
LEFT JOIN plavki USING (dataset, nplv)
LEFT JOIN chugun USING (dataset, nplv)
"""

SCRAP_FEATURES = """
WITH scrap AS (
    SELECT dataset, nplv, count(*) AS loads, count(DISTINCT vdl) AS kinds, sum(ves) AS scrap_weight
    FROM lom GROUP BY ALL
), main_kind AS (
    SELECT dataset, nplv, vdl, sum(ves) AS kind_weight
    FROM lom GROUP BY dataset, nplv, vdl
    QUALIFY row_number() OVER (PARTITION BY dataset, nplv ORDER BY round(sum(ves), 3) DESC, vdl) = 1
), charge AS (
    SELECT dataset, nplv, avg(ves) AS hot_metal FROM chugun GROUP BY ALL
)
SELECT scrap.*, vdl AS main_vdl,
       kind_weight / nullif(scrap_weight, 0) AS main_share,
       scrap_weight / nullif(scrap_weight + hot_metal, 0) AS scrap_share
FROM scrap JOIN main_kind USING (dataset, nplv) LEFT JOIN charge USING (dataset, nplv)
"""

OPERATION_DURATIONS = f"""
SELECT dataset, nplv, nop, vr_nach, vr_kon,
       {_MINUTES} AS total_minutes,
       {_SECONDS} AS total_seconds,
       {_MINUTES} // 1440 AS part_days,
       ({_MINUTES} // 60 % 24)::INT AS part_hours,
       ({_MINUTES} % 60)::INT AS part_minutes,
       {_MICROSECONDS} % 60000000 / 1e6 AS part_seconds
FROM chronom
"""

_TIMED_OPERATIONS = f"""
SELECT *, coalesce({_MINUTES}, 0) AS mins, coalesce({_SECONDS}, 0) AS secs FROM chronom
"""

OPERATION_FEATURES = f"""
SELECT dataset, nplv, coalesce(sum(o2), 0) AS sum_o2,
       sum(if(nop = 'Нагрев лома', mins, 0))::BIGINT AS lom_nagrev_total_minutes,
       sum(if(nop = 'Полусухое торкрет.', 1, 0))::BIGINT AS torcr_count,
       sum(if(nop = 'Слив шлака', secs, 0))::BIGINT AS sliv_shlaka_total_sec,
       sum(if(nop = 'Наведение гарнисажа', 1, 0))::BIGINT AS garnisazh_cnt,
       sum(if(nop = 'Обрыв горловины', secs, 0))::BIGINT AS obr_gorl_total_sec,
       sum(if(nop = 'Отсутствие O2', secs, 0))::BIGINT AS ots_02_total_sec,
       sum(if(nop = 'Отсутствие чугуна', mins, 0))::BIGINT AS ots_chugun_total_sec,
       sum(if(starts_with(nop, 'Неиспр.'), mins, 0))::BIGINT AS neispr_total_min,
       sum(if(starts_with(nop, 'Ожидание'), mins, 0))::BIGINT AS ozhidanie_total_min,
       sum(if(nop = 'Замер положения фурм', mins, 0))::BIGINT AS zamer_furm_total_min
FROM ({_TIMED_OPERATIONS})
JOIN plavki USING (dataset, nplv)
JOIN ({TARGETS}) USING (dataset, nplv)
WHERE vr_kon < plavka_vr_kon
GROUP BY dataset, nplv
"""

OPERATION_TOTALS = f"""
SELECT dataset, nplv, nop, count(*) AS operations, sum(mins)::BIGINT AS total_minutes,
       sum(secs)::BIGINT AS total_seconds, coalesce(sum(o2), 0) AS sum_o2
FROM ({_TIMED_OPERATIONS}) JOIN ({HEAT_ENDS}) USING (dataset, nplv)
WHERE vr_kon < heat_end
GROUP BY dataset, nplv, nop
"""

OPERATION_COUNTS = f"""
SELECT dataset, nplv, count(nop) AS operations, count(DISTINCT nop) AS operation_names,
       count(DISTINCT type_oper) AS operation_classes
FROM (SELECT DISTINCT dataset, nplv FROM ({TARGETS})) LEFT JOIN chronom USING (dataset, nplv)
GROUP BY dataset, nplv
"""

HEAT_LENGTHS = f"""
SELECT date_trunc('month', vr_kon)::DATE AS month_start, plavka_napr_zad AS route,
       count(*) AS records, avg({_MINUTES}) AS avg_minutes, max({_SECONDS}) AS max_seconds
FROM (SELECT *, plavka_vr_nach AS vr_nach, plavka_vr_kon AS vr_kon FROM plavki)
WHERE dataset = 'train' AND vr_nach < vr_kon
GROUP BY ALL
"""


def _material_aggregates_sql(prefix: str, name: str) -> str:
    kilograms = f"if(nmsyp = '{name}', vssyp, NULL)"
    return f"""
       count({kilograms}) AS {prefix}_cnt,
       coalesce(sum({kilograms}), 0) AS {prefix}_sum,
       coalesce(avg({kilograms}), 0) AS {prefix}_avg,
       coalesce({stddev_sql(kilograms)}, 0) AS {prefix}_std"""


_ADDITIONS_BEFORE_RECORDED_END = (
    "sip JOIN plavki USING (dataset, nplv) WHERE dat_otd < plavka_vr_kon"
)

ADDITION_FEATURES = f"""
SELECT dataset, nplv,
       {_material_aggregates_sql("ugol", "Уголь ТО")},
       {_material_aggregates_sql("flumag", "ФЛЮМАГ")},
       {_material_aggregates_sql("uzvcoi", "изв_ЦОИ")},
       {_material_aggregates_sql("flusfomi", "Флюс ФОМИ")},
       first(nmsyp ORDER BY dat_otd, nmsyp) AS first_sip,
       last(nmsyp ORDER BY dat_otd, nmsyp) AS last_sip
FROM {_ADDITIONS_BEFORE_RECORDED_END}
GROUP BY dataset, nplv
"""

NUMBERED_ADDITIONS = f"""
SELECT dataset, nplv, seq_no, drops + 1 - seq_no AS seq_no_inv, vdsyp, nmsyp, vssyp, dat_otd
FROM (
    SELECT *, count(*) OVER (PARTITION BY dataset, nplv) AS drops,
           row_number() OVER (
               PARTITION BY dataset, nplv ORDER BY dat_otd, nmsyp, vssyp, vdsyp
           ) AS seq_no
    FROM {_ADDITIONS_BEFORE_RECORDED_END}
)
"""

_ADDITIONS_BEFORE_LATEST_END = (
    f"sip JOIN ({HEAT_ENDS}) USING (dataset, nplv) WHERE dat_otd < heat_end"
)

MATERIAL_STATISTICS = f"""
SELECT dataset, nplv, nmsyp, count(*) AS drops, sum(vssyp) AS sum_weight, avg(vssyp) AS avg_weight,
       coalesce({stddev_sql("vssyp")}, 0) AS std_weight,
       CASE WHEN count(*) >= 3 AND min(vssyp) < max(vssyp)
            THEN round(avg(pow(excess, 3)) / pow(avg(pow(excess, 2)), 1.5), 8) END AS skew_weight
FROM (
    SELECT *, vssyp - avg(vssyp) OVER (PARTITION BY dataset, nplv, nmsyp) AS excess
    FROM {_ADDITIONS_BEFORE_LATEST_END}
)
GROUP BY dataset, nplv, nmsyp
"""

ADDITIONS_BY_BLOW_PHASE = f"""
WITH kept AS (
    SELECT * FROM {_ADDITIONS_BEFORE_LATEST_END}
), phases AS (
    SELECT dataset, nplv, dat_otd,
           CASE WHEN count(vr_nach) = 0 THEN 'no_blow'
                WHEN bool_or(dat_otd BETWEEN vr_nach AND vr_kon) THEN 'during'
                WHEN bool_and(dat_otd < vr_nach) THEN 'before'
                WHEN bool_and(dat_otd > vr_kon) THEN 'after'
                ELSE 'between' END AS phase
    FROM kept LEFT JOIN ({BLOWS}) USING (dataset, nplv)
    GROUP BY dataset, nplv, dat_otd
)
SELECT dataset, nplv, phase, count(*) AS drops, sum(vssyp) AS sum_weight,
       count(DISTINCT nmsyp) AS materials
FROM kept JOIN phases USING (dataset, nplv, dat_otd)
GROUP BY dataset, nplv, phase
"""

GAS_BEFORE_HEAT_END = """
SELECT dataset, gas.* EXCLUDE (dataset), plavka_vr_kon AS heat_end
FROM gas JOIN plavki USING (dataset, nplv)
WHERE gas_time < plavka_vr_kon
"""

_CHANNEL_SUMMARIES = ", ".join(
    f"min({x}) AS min_{x}, max({x}) AS max_{x}, {mean(x)} AS avg_{x}, {stddev_sql(x)} AS srd_{x}"
    for x in _CHANNELS
)

GAS_FEATURES = f"""
SELECT dataset, nplv, {_CHANNEL_SUMMARIES} FROM ({GAS_BEFORE_HEAT_END}) GROUP BY dataset, nplv
"""

GAS_FEATURES_BEFORE_END = f"""
SELECT dataset, nplv, lead_minutes, count(*) AS samples, avg(t) AS avg_t, max(co) AS max_co,
       max(gas_time) AS last_time,
       last(t ORDER BY gas_time, t, co) AS last_t,
       last(co ORDER BY gas_time, t, co) AS last_co
FROM gas
JOIN (SELECT *, unnest([0, 5, 10, 15, 20]) AS lead_minutes FROM ({HEAT_ENDS})) USING (dataset, nplv)
WHERE gas_time < heat_end - to_minutes(lead_minutes)
GROUP BY dataset, nplv, lead_minutes
"""

GAS_OPERATION_JOIN = """
SELECT gas.dataset, gas.nplv, gas_time, t, co, nop, vr_nach, vr_kon
FROM gas LEFT JOIN chronom
  ON chronom.dataset = gas.dataset AND chronom.nplv = gas.nplv
 AND gas_time BETWEEN vr_nach AND vr_kon
"""

GAS_BY_OPERATION = f"""
SELECT dataset, nplv, nop, count(*) AS samples, avg(t) AS avg_t, {stddev_sql("t")} AS std_t,
       avg(co) AS avg_co, avg(co2) AS avg_co2, avg(gas.o2) AS avg_o2
FROM gas JOIN ({HEAT_ENDS}) USING (dataset, nplv) JOIN chronom USING (dataset, nplv)
WHERE gas_time < heat_end AND gas_time BETWEEN vr_nach AND vr_kon
GROUP BY dataset, nplv, nop
"""

BLOW_SAMPLES = f"""
SELECT * FROM ({GAS_BEFORE_HEAT_END}) JOIN ({BLOWS}) USING (dataset, nplv)
WHERE gas_time BETWEEN vr_nach AND vr_kon
"""

BLOW_TEMPERATURE_FEATURES = f"""
SELECT *
FROM (SELECT DISTINCT dataset, nplv FROM ({GAS_BEFORE_HEAT_END}))
LEFT JOIN (
    SELECT dataset, nplv, avg(t) AS avg_t_produvka, {stddev_sql("t")} AS std_t_produvka,
           min(t) AS min_t_produvka, quantile_cont(t, 0.1::DOUBLE) AS percentile_10_produvka,
           quantile_cont(t, 0.9::DOUBLE) AS percentile_90_produvka
    FROM ({BLOW_SAMPLES})
    GROUP BY dataset, nplv
) USING (dataset, nplv)
"""

BLOW_GAS_COMPOSITION = f"""
SELECT dataset, nplv, channel, count(*) AS samples, avg(x) AS avg_value,
       {stddev_sql("x")} AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.1::DOUBLE) AS p10, quantile_cont(x, 0.9::DOUBLE) AS p90
FROM ({BLOW_SAMPLES}) UNPIVOT (x FOR channel IN ({", ".join(_CHANNELS)}))
GROUP BY dataset, nplv, channel
"""

BLOW_GAS_PROFILE = f"""
WITH main_blows AS (
    SELECT * FROM ({BLOWS}) WHERE vr_nach < vr_kon
    QUALIFY row_number() OVER (PARTITION BY dataset, nplv ORDER BY -{_MICROSECONDS}, vr_nach) = 1
)
SELECT dataset, nplv,
       (10::HUGEINT * (epoch_us(gas_time) - epoch_us(vr_nach)) // {_MICROSECONDS})::INT AS slice_no,
       count(*) AS samples, avg(t) AS avg_t, avg(co) AS avg_co, avg(co2) AS avg_co2
FROM gas JOIN main_blows USING (dataset, nplv) JOIN ({HEAT_ENDS}) USING (dataset, nplv)
WHERE vr_nach <= gas_time AND gas_time < vr_kon AND gas_time < heat_end
GROUP BY ALL
"""

LANCE_FEATURES = f"""
SELECT dataset, nplv, count(*) AS readings, min(sec) AS first_time, max(sec) AS last_time,
       min(ras) AS min_ras, max(ras) AS max_ras, avg(ras) AS avg_ras, {stddev_sql("ras")} AS std_ras,
       min(pol) AS min_pol, max(pol) AS max_pol, avg(pol) AS avg_pol, {stddev_sql("pol")} AS std_pol
FROM produv JOIN ({HEAT_ENDS}) USING (dataset, nplv)
WHERE sec < heat_end AND ras > 0
GROUP BY dataset, nplv
"""

OXYGEN_BLOWN = f"""
WITH instants AS (
    SELECT dataset, nplv, epoch_us(sec) AS instant, avg(ras) AS flow
    FROM produv JOIN ({HEAT_ENDS}) USING (dataset, nplv)
    WHERE sec < heat_end
    GROUP BY ALL
), held AS (
    SELECT *, least(60, coalesce(lead(instant) OVER heat - instant, 0) / 1e6) AS secs
    FROM instants
    WINDOW heat AS (PARTITION BY dataset, nplv ORDER BY instant)
)
SELECT dataset, nplv, count(*) AS readings, sum(flow * secs) / 60 AS oxygen,
       sum(if(flow > 0, secs, 0)) AS blowing_sec
FROM held
GROUP BY dataset, nplv
"""

GAS_WITH_LANCE_STATE = """
WITH in_force AS (
    SELECT dataset, nplv, gas_time, sec, ras, pol
    FROM (SELECT DISTINCT dataset, nplv, gas_time, date_trunc('minute', gas_time) AS slot FROM gas)
    JOIN (
        SELECT *, date_trunc('minute', sec) + to_minutes(unnest([0, 1])) AS slot FROM produv
    ) USING (dataset, nplv, slot)
    WHERE sec BETWEEN gas_time - INTERVAL 60 SECOND AND gas_time
    QUALIFY row_number() OVER (
        PARTITION BY dataset, nplv, gas_time ORDER BY sec DESC, ras DESC, pol DESC
    ) = 1
)
SELECT dataset, nplv, gas_time, t, co, sec, ras, pol
FROM gas LEFT JOIN in_force USING (dataset, nplv, gas_time)
"""

# All 90 columns of the train and test tables, after a column that tells the two apart.
FEATURE_TABLES = f"""
SELECT * EXCLUDE (verdict)
FROM ({SCREENED_TARGETS})
JOIN ({STATIC_FEATURES}) USING (dataset, nplv)
LEFT JOIN ({OPERATION_FEATURES}) USING (dataset, nplv)
LEFT JOIN ({ADDITION_FEATURES}) USING (dataset, nplv)
LEFT JOIN ({GAS_FEATURES}) USING (dataset, nplv)
LEFT JOIN ({BLOW_TEMPERATURE_FEATURES}) USING (dataset, nplv)
WHERE verdict = 'kept'
"""

_OVERVIEW = f"""
SELECT nplv, tst, c, plavka_vr_kon, plavka_nmz, plavka_st_furm, plavka_st_gol, ves, si, data_zamera,
       sum_o2, lom_nagrev_total_minutes, torcr_count, sliv_shlaka_total_sec, ozhidanie_total_min,
       ugol_cnt, flumag_sum, uzvcoi_avg, flusfomi_std, first_sip, last_sip,
       min_v, max_t, avg_co, srd_co2, avg_o2, avg_t_produvka, std_t_produvka, min_t_produvka,
       percentile_10_produvka, percentile_90_produvka
FROM ({FEATURE_TABLES})
"""

TRAIN_FEATURE_TABLE = f"{_OVERVIEW} WHERE dataset = 'train'"
TEST_FEATURE_TABLE = f"{_OVERVIEW} WHERE dataset = 'test'"

_ADDITION_INPUTS = [
    f"{material}_{statistic}"
    for statistics in (["avg", "std", "sum"], ["cnt"])
    for material in ("flumag", "flusfomi", "ugol", "uzvcoi")
    for statistic in statistics
]
_GAS_INPUTS = [
    f"{it}_{x}" for it in ("avg", "max", "min", "srd") for x in sorted(_CHANNELS)
]

FEATURE_MATRIX = f"""
SELECT dataset, nplv,
       cr, cu, mn, ni, p, plavka_st_furm, plavka_st_gol, plavka_stfut, s, si, t, ti, v, ves,
       plavka_napr_zad, plavka_nmz, plavka_tipe_fur, plavka_tipe_gol,
       sum_o2, garnisazh_cnt, lom_nagrev_total_minutes, neispr_total_min, obr_gorl_total_sec,
       ots_02_total_sec, ots_chugun_total_sec, ozhidanie_total_min, sliv_shlaka_total_sec,
       torcr_count, zamer_furm_total_min,
       {", ".join(_ADDITION_INPUTS)}, first_sip, last_sip,
       {", ".join(_GAS_INPUTS)},
       avg_t_produvka, min_t_produvka, percentile_10_produvka, percentile_90_produvka,
       std_t_produvka
FROM ({FEATURE_TABLES})
"""

_EXTRACTORS = {
    "static_features": STATIC_FEATURES,
    "operation_features": OPERATION_FEATURES,
    "addition_features": ADDITION_FEATURES,
    "gas_features": GAS_FEATURES,
    "blow_temperature_features": BLOW_TEMPERATURE_FEATURES,
}

_EXTRACTED_COLUMNS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS extractor, {place} AS place FROM (DESCRIBE {sql})"
    for place, (name, sql) in enumerate(_EXTRACTORS.items())
)

FEATURE_ROLES = f"""
SELECT column_name AS feature, extractor,
       ['float', 'int', 'category', 'time'][kind] AS feature_role,
       if(kind < 4, row_number() OVER (ORDER BY kind = 4, place, kind, column_name), NULL)::INT
           AS input_no
FROM (
    SELECT *, list_position(['DOUBLE', 'BIGINT', 'VARCHAR', 'TIMESTAMP'], column_type) AS kind
    FROM ({_EXTRACTED_COLUMNS})
)
WHERE column_name NOT IN ('dataset', 'nplv')
"""

# A pattern for DuckDB's COLUMNS that picks the 78 numeric features of FEATURE_TABLES.
NUMERIC_FEATURES = """COLUMNS(* EXCLUDE (
    dataset, nplv, tst, c, plavka_vr_nach, plavka_vr_kon, data_zamera,
    plavka_nmz, plavka_napr_zad, plavka_tipe_fur, plavka_tipe_gol, first_sip, last_sip
))"""

# One row per row of FEATURE_TABLES and numeric feature, nulls included.
FEATURE_VALUES = f"""
SELECT *
FROM (
    SELECT row_number() OVER () AS row_no, dataset, nplv, tst, c, {NUMERIC_FEATURES}::DOUBLE
    FROM ({FEATURE_TABLES})
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_no, dataset, nplv, tst, c))))
"""
