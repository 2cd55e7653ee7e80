"""DuckDB SQL equivalents of the encoding jobs, run over the stored tables."""

from heatfeat.features.plain_sql import FEATURE_TABLES, FEATURE_VALUES

_CATEGORICAL_COLUMNS = (
    "plavka_nmz plavka_napr_zad plavka_tipe_fur plavka_tipe_gol first_sip last_sip"
)

_CATEGORY_CODE_EXPRS = ", ".join(f"""coalesce(list_position(
        (SELECT list_sort(list_distinct(list({name}))) FROM features WHERE dataset = 'train'), {name}
    ) - 1, -1)::INT AS {name}_code""" for name in _CATEGORICAL_COLUMNS.split())

CATEGORY_CODES = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLES})
SELECT dataset, nplv, {_CATEGORY_CODE_EXPRS} FROM features
"""

_OVERVIEW_COLUMNS = """
    plavka_st_furm plavka_st_gol ves si
    sum_o2 lom_nagrev_total_minutes torcr_count sliv_shlaka_total_sec ozhidanie_total_min
    ugol_cnt flumag_sum uzvcoi_avg flusfomi_std min_v max_t avg_co srd_co2 avg_o2
    avg_t_produvka std_t_produvka min_t_produvka percentile_10_produvka percentile_90_produvka
""".split()

_IMPUTED_EXPRS = ", ".join(
    f"max(coalesce(x, mean, 0)) FILTER (feature = '{name}') AS {name}"
    for name in _OVERVIEW_COLUMNS
)

IMPUTED_FEATURES = f"""
SELECT dataset, nplv, {_IMPUTED_EXPRS},
       coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (x IS NULL), '')
           AS missing_features
FROM (
    SELECT *, avg(x) FILTER (dataset = 'train') OVER (PARTITION BY feature) AS mean
    FROM ({FEATURE_VALUES})
)
GROUP BY row_no, dataset, nplv
"""
