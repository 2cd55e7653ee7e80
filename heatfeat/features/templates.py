"""SQL-based feature extraction, as an alternative to the DataFrame API."""

import re
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.functions.durations import register_sql_functions
from heatfeat.operators.frames import union_all
from heatfeat.schemas import DECLARED_TABLES, TARGET_TABLES, check_mode
from heatfeat.shop import Shop

# Temp views are session-scoped, so lock to stop concurrent queries replacing each other's views.
_TEMP_VIEW_LOCK = threading.Lock()

# Example template: count operations, distinct names and distinct classes per target heat.
OPERATION_COUNTS_TEMPLATE = """
SELECT nplv,
       coalesce(operations, 0) AS operations,
       coalesce(operation_names, 0) AS operation_names,
       coalesce(operation_classes, 0) AS operation_classes
FROM (SELECT DISTINCT nplv FROM {target})
LEFT JOIN (
    SELECT nplv,
           count(*) AS operations,
           count(DISTINCT nop) AS operation_names,
           count(DISTINCT type_oper) AS operation_classes
    FROM chronom_{mode}
    GROUP BY nplv
) USING (nplv)
{cond}
"""

# Example query: train heat durations by month and casting route.
HEAT_LENGTHS_QUERY = """
SELECT trunc(date(plavka_vr_kon), 'month') AS month_start,
       plavka_napr_zad AS route,
       count(*) AS records,
       avg(datediff_minutes(plavka_vr_kon, plavka_vr_nach)) AS avg_minutes,
       max(datediff_seconds(plavka_vr_kon, plavka_vr_nach)) AS max_seconds
FROM plavki_train
WHERE plavka_vr_nach < plavka_vr_kon
GROUP BY month_start, route
"""


def run_sql(shop: Shop, query: str) -> DataFrame:
    """Run a Spark SQL statement, unchanged, over tables like ``gas_train`` or ``target_train``.

    Tables are registered as temp views for this statement only, and existing views with the same
    names are restored afterwards. The statement may call ``datediff_minutes(end, start)`` and
    ``datediff_seconds(end, start)``.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        if "datediff_" in query.lower():
            register_sql_functions(shop.spark)
        for table in DECLARED_TABLES:
            if table.name in tokens:
                stack.enter_context(_scoped_temp_view(table.name, shop.declared(table)))
        return shop.spark.sql(query)


@contextmanager
def _scoped_temp_view(name: str, rows: DataFrame) -> Iterator[None]:
    spark = rows.sparkSession
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    previous_df = spark.table(name) if view_exists else None
    rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        if previous_df is None:
            spark.catalog.dropTempView(name)
        else:
            previous_df.createOrReplaceTempView(name)


@dataclass(frozen=True)
class SqlExtractor:
    """A feature extractor defined by a SQL template that returns ``nplv`` and feature columns.

    Supported placeholders are ``{mode}`` (``train`` or ``test``), ``{target}`` (that mode's target
    table) and ``{cond}`` (an optional trailing clause, such as ``limit 500`` for a preview).
    """

    template: str
    cond: str = ""

    def render(self, mode: str) -> str:
        """Render the SQL for one mode, leaving braces that are not placeholders unchanged."""
        values = {
            "mode": check_mode(mode),
            "target": TARGET_TABLES[mode],
            "cond": self.cond,
        }
        return re.sub(
            r"\{(mode|target|cond)\}", lambda match: values[match[1]], self.template
        )

    def __call__(self, shop: Shop) -> DataFrame:
        """Run the template for each mode and union the results, with the mode in ``dataset``."""
        return union_all(
            run_sql(shop, self.render(mode)).select(F.lit(mode).alias("dataset"), "*")
            for mode in shop.modes
        )
