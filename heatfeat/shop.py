"""Access to a converter shop's tables and the derived views shared across jobs."""

import operator
from collections.abc import Callable
from functools import cache, cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatfeat.functions.durations import MIN_TIMESTAMP, ONE_MICROSECOND
from heatfeat.operators.frames import move_columns_first, union_all
from heatfeat.operators.intervals import Intervals, Tally
from heatfeat.operators.pruning import build_range_filter
from heatfeat.operators.skew import HotKeys, lookup_join, many_to_many_join
from heatfeat.schemas import (
    EVENT_TIME_COLUMNS,
    HEAT_COLUMNS,
    HEAT_KEY,
    MODES,
    TARGET_TABLES,
    DeclaredTable,
    check_mode,
    get_stored_schema,
)
from heatfeat.sources.storage import materialize

# The name of the oxygen blow in the operation log.
BLOW = "Продувка"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory within a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def with_dataset(df: DataFrame, entity: str) -> DataFrame:
    """Add the ``dataset`` column to a stored target table. Other entities already have it."""
    for mode, target_table in TARGET_TABLES.items():
        if entity == target_table:
            return df.withColumn("dataset", F.lit(mode))
    return df


class Shop:
    """A shop's DataFrames keyed by entity, such as ``shop["gas"]``, each with a ``dataset`` column.

    ``read_entity`` loads an entity and is called lazily, on first access. A shop that is
    ``part_of`` another reuses that parent's hot keys instead of detecting its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_entity: Callable[[str], DataFrame],
        modes: tuple[str, ...] = MODES,
        part_of: "Shop | None" = None,
    ):
        self.spark = spark
        self.modes = modes
        self._read = cache(read_entity)
        self._whole = part_of
        # Memoizes calls by function and arguments; DataFrames are compared by identity.
        self._once = cache(operator.call)
        self._hot_heats: dict[str, HotKeys] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, mode: str | None = None
    ) -> "Shop":
        """Create a shop from a data directory's Parquet tables, optionally filtered to one mode."""

        def read_entity(entity: str) -> DataFrame:
            df = spark.read.schema(get_stored_schema(entity)).parquet(
                table_path(data_dir, entity)
            )
            return with_dataset(df, entity)

        shop = cls(spark, read_entity)
        return shop if mode is None else shop.only(mode)

    def __getitem__(self, entity: str) -> DataFrame:
        return self._read(entity)

    def declared(self, table: DeclaredTable) -> DataFrame:
        """Return a declared table, such as ``gas_train``, without the ``dataset`` column."""
        return self.only(table.dataset)[table.entity].select(*table.schema.names)

    def only(self, mode: str) -> "Shop":
        """Return a shop filtered to ``train`` or ``test``. Other modes raise ``ValueError``."""
        mode_literal = F.lit(check_mode(mode))

        def read_entity(entity: str) -> DataFrame:
            # A literal dataset is optimized out of every key, leaving only the heat number.
            return (
                self[entity]
                .where(F.col("dataset") == mode_literal)
                .withColumn("dataset", mode_literal)
            )

        return Shop(self.spark, read_entity, (mode,), part_of=self)

    def only_heats(self, heats_df: DataFrame) -> "Shop":
        """Return a shop filtered to the given distinct heats, materializing each table once.

        A heat number filter is pushed down, so scan cost scales with the heats, not the table size.
        """
        range_filter = build_range_filter(heats_df, "nplv")

        def read_entity(entity: str) -> DataFrame:
            pruned_df = self[entity].where(range_filter)
            return materialize(lookup_join(pruned_df, heats_df, HEAT_KEY, "left_semi"))

        return Shop(self.spark, read_entity, self.modes)

    def plus(self, other: "Shop") -> "Shop":
        """Return a shop that unions each table with its counterpart in ``other``."""
        return Shop(
            self.spark,
            lambda entity: self[entity].unionByName(other[entity]),
            self.modes,
        )

    def replacing(
        self, entity: str, df: DataFrame, hot_keys: HotKeys | None = None
    ) -> "Shop":
        """Return a shop with one entity replaced by a filtered or streaming DataFrame.

        Pass ``hot_keys`` if the replacement's hot keys differ from those of the stored table.
        """
        shop = Shop(
            self.spark,
            lambda name: df if name == entity else self[name],
            self.modes,
            self,
        )
        shop._once = self._once
        if hot_keys is not None:
            shop._hot_heats[entity] = hot_keys
        return shop

    def hot_heats(self, entity: str) -> HotKeys:
        """Return an entity's hot keys (heats too large for one task), computed at most once."""
        if self._whole and entity not in self._hot_heats:
            return self._whole.hot_heats(entity)
        hot_keys = HotKeys(self[entity], HEAT_KEY, count_by=["nplv"])
        return self._hot_heats.setdefault(entity, hot_keys)

    def join(
        self, entity: str, per_heat_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join an entity's rows to a DataFrame with one row per heat."""
        return self.hot_heats(entity).join(self[entity], per_heat_df, how)

    @cached_property
    def targets(self) -> DataFrame:
        """The labelled train heats and the test heats to predict, including duplicates."""
        return union_all(self[TARGET_TABLES[mode]] for mode in self.modes)

    @cached_property
    def heat_ends(self) -> DataFrame:
        """One row per recorded heat with ``heat_end``, its latest recorded end time or null."""
        return (
            self["plavki"]
            .groupBy(*HEAT_COLUMNS)
            .agg(F.max("plavka_vr_kon").alias("heat_end"))
        )

    @cached_property
    def grades(self) -> DataFrame:
        """One row per recorded heat with its steel ``grade`` (the minimum if records conflict)."""
        return (
            self["plavki"]
            .groupBy(*HEAT_COLUMNS)
            .agg(F.min("plavka_nmz").alias("grade"))
        )

    @property
    def cutoffs(self) -> Intervals:
        """One interval per heat record, covering all timestamps strictly before its end."""
        return self._once(_build_cutoff_intervals, self["plavki"])

    @property
    def blows(self) -> Intervals:
        """Intervals of the logged oxygen blows, including duplicates."""
        return self._once(_build_blow_intervals, self["chronom"])

    @property
    def operations(self) -> Intervals:
        """Intervals of all logged operations with their names and times, including duplicates."""
        return self._once(_build_operation_intervals, self["chronom"])

    def within(self, log: str, intervals: Intervals, how: str = "inner") -> DataFrame:
        """Range join a log's rows to the intervals of their heat that contain their event time."""
        return intervals.match(
            self[log], EVENT_TIME_COLUMNS[log], how, self.hot_heats(log)
        )

    def tally(self, *layers: Intervals, by: tuple[str, ...] = ()) -> Tally:
        """Return a memoized ``Tally`` for counting matches against the given interval layers."""
        return self._once(Tally.of, *layers, by=by)

    def counted_within(
        self, log: str, *layers: Intervals, by: tuple[str, ...] = (), how: str = "inner"
    ) -> DataFrame:
        """Return a log's rows, duplicated or weighted by the intervals that contain them."""
        tally = self.tally(*layers, by=by)
        return tally.count(self[log], EVENT_TIME_COLUMNS[log], how, self.hot_heats(log))

    def before_end(self, log: str) -> DataFrame:
        """Return log rows from strictly before their heat's latest end time, adding ``heat_end``.

        Later rows would cause target leakage.
        """
        return self.join(log, self.heat_ends).where(
            f"{EVENT_TIME_COLUMNS[log]} < heat_end"
        )

    def paired_with_ends(self, log: str) -> DataFrame:
        """Join each log row to every record of its heat that ends after it, adding ``heat_end``."""
        heat_ends_df = self["plavki"].selectExpr(
            *HEAT_COLUMNS, "plavka_vr_kon AS heat_end"
        )
        joined_df = many_to_many_join(
            self[log], heat_ends_df, HEAT_KEY, hot_left=self.hot_heats(log)
        )
        return move_columns_first(
            joined_df.where(f"{EVENT_TIME_COLUMNS[log]} < heat_end"), *HEAT_COLUMNS
        )

    def heats_seen_before_end(self, log: str) -> DataFrame:
        """Return distinct heats with a log row before their end, pre-aggregating for the join."""
        first_event_df = (
            self[log]
            .groupBy(*HEAT_COLUMNS)
            .agg(F.min(EVENT_TIME_COLUMNS[log]).alias("first_time"))
        )
        joined_df = first_event_df.join(self.heat_ends, list(HEAT_COLUMNS))
        return joined_df.where("first_time < heat_end").select(*HEAT_COLUMNS)


# A computation on a shop's tables, such as a feature extractor.
Job = Callable[[Shop], DataFrame]


def isolate_hot_heats(log: str) -> Callable[[Job], Job]:
    """Decorate a multi-step per-heat job to process a log's regular and hot keys separately.

    Regular heats then share one shuffle across joins, windows and aggregations. Only hot keys go
    through the more expensive skew handling that distributes their rows across tasks.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(shop: Shop) -> DataFrame:
            splits = shop.hot_heats(log).apart(shop[log])
            return union_all(
                job(shop.replacing(log, df, hot_keys)) for df, hot_keys in splits
            )

        return wrapper

    return decorator


def _build_cutoff_intervals(records: DataFrame) -> Intervals:
    return Intervals.of(
        records, HEAT_KEY, MIN_TIMESTAMP, f"plavka_vr_kon - {ONE_MICROSECOND}"
    )


def _build_blow_intervals(log: DataFrame) -> Intervals:
    return Intervals.of(log.where(F.col("nop") == BLOW), HEAT_KEY, "vr_nach", "vr_kon")


def _build_operation_intervals(log: DataFrame) -> Intervals:
    return Intervals.of(
        log, HEAT_KEY, "vr_nach", "vr_kon", keep=["nop", "vr_nach", "vr_kon"]
    )
