"""DuckDB SQL equivalents of the evaluation jobs, written against the stored tables."""

from heatfeat.ingest.plain_sql import PARSED_LINES, accepted_rows

GRADES = "SELECT dataset, nplv, min(plavka_nmz) AS grade FROM plavki GROUP BY ALL"

_LABELLED = f"""
SELECT nplv, tst, c, grade, ((nplv % 5 + 5) % 5)::INT AS fold
FROM target_train LEFT JOIN (SELECT * FROM ({GRADES}) WHERE dataset = 'train') USING (nplv)
WHERE nplv <> 511135 AND tst IS NOT NULL AND c IS NOT NULL
"""

_LOWER_MEDIANS = """
list_sort(list(tst))[(count(*) + 1) // 2] AS tst, list_sort(list(c))[(count(*) + 1) // 2] AS c
"""

GRADE_MEDIAN_CROSS_VALIDATION = f"""
WITH labelled AS (
    {_LABELLED}
), others AS (
    SELECT tst, c, grade, unnest(list_filter(range(5), lambda other: other <> fold)) AS judged_fold
    FROM labelled
)
SELECT fold, count(*) AS samples,
       count(*) FILTER (abs(it.tst - coalesce(of_grade.tst, of_all.tst)) < 20) AS tst_hits,
       count(*) FILTER (abs(it.c - coalesce(of_grade.c, of_all.c)) < 0.02::DOUBLE) AS c_hits,
       (tst_hits + c_hits) / (2 * samples) AS hit_rate
FROM labelled it
LEFT JOIN (SELECT judged_fold, grade, {_LOWER_MEDIANS} FROM others GROUP BY 1, 2) of_grade
  ON of_grade.judged_fold = fold AND of_grade.grade = it.grade
LEFT JOIN (SELECT judged_fold, {_LOWER_MEDIANS} FROM others GROUP BY 1) of_all
  ON of_all.judged_fold = fold
GROUP BY fold
"""

GRADE_MEDIAN_SUBMISSION = f"""
WITH labelled AS (
    {_LABELLED}
), of_all AS (
    SELECT {_LOWER_MEDIANS} FROM labelled
)
SELECT nplv, row_number() OVER (ORDER BY nplv) + 1 AS line_no,
       coalesce(tst, (SELECT tst FROM of_all)) AS tst, coalesce(c, (SELECT c FROM of_all)) AS c
FROM (SELECT DISTINCT nplv FROM sample_submission WHERE nplv <> 511135)
LEFT JOIN (SELECT * FROM ({GRADES}) WHERE dataset = 'test') USING (nplv)
LEFT JOIN (SELECT grade, {_LOWER_MEDIANS} FROM labelled GROUP BY grade) USING (grade)
"""

_SCORES = """
count(nplv) AS samples,
count(*) FILTER (tst_error < 20) AS tst_hits,
count(*) FILTER (c_error < 0.02::DOUBLE) AS c_hits,
(tst_hits + c_hits) / nullif(2 * samples, 0) AS hit_rate,
avg(tst_error) AS tst_mae,
avg(c_error) AS c_mae
"""

# Parse each submission as if it were a directory containing a lab results file (target_train.csv).
SUBMISSION_SCORES = f"""
WITH csv_lines AS (
    SELECT * REPLACE (file_path || '/target_train.csv' AS file_path)
    FROM submission_lines WHERE ends_with(file_path, '.csv')
), {PARSED_LINES}, pairs AS (
    SELECT left(file_path, -length('/target_train.csv')) AS file_path, nplv, grade,
           abs(truth.tst - guess.tst) AS tst_error, abs(truth.c - guess.c) AS c_error
    FROM ({accepted_rows("target_train")}) guess JOIN ({_LABELLED}) truth USING (nplv)
)
SELECT file_path, 'overall' AS scope, NULL::VARCHAR AS grade, {_SCORES}
FROM (SELECT DISTINCT file_path FROM submission_lines WHERE ends_with(file_path, '.csv'))
LEFT JOIN pairs USING (file_path)
GROUP BY file_path
UNION ALL
SELECT file_path, 'grade', grade, {_SCORES} FROM pairs GROUP BY file_path, grade
"""
