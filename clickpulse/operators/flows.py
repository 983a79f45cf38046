"""How users move between pages: the way from a view over a click to the next page, and where traffic flows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickpulse.operators.metrics import utc_date
from clickpulse.operators.users import with_known_time

_DAY = 86_400_000_000


def page_click_funnel(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per page: its viewers, those who then clicked on it, and those who then viewed another page.

    Each step is later than the one before, and all happen within 24 hours of the view. For a click the latest view
    before it and the first view of another page after it decide, so each user's events are put in order once.
    They are dealt by user and day, a view also to the days next to its own, so a very active user is spread
    over many tasks.
    """
    at = F.unix_micros(time_col)
    kind = F.when(F.col("event_type") == "page_view", "view").when(F.col("event_type") == "button_click", "click")
    steps = with_known_time(events, time_col).select("user_id", "page_url", at.alias("at"), kind.alias("kind"))
    steps = steps.where("kind is not null").distinct()
    day = F.floor(F.col("at") / _DAY)
    days = F.when(F.col("kind") == "view", F.array(day - 1, day, day + 1)).otherwise(F.array(day))
    dealt = steps.withColumn("day", F.explode(days)).repartition("user_id", "day")

    def before(*keys: str) -> Column:
        """The latest view of the same page earlier than the row."""
        earlier = Window.partitionBy("user_id", "day", *keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
        return F.max(F.when(F.col("kind") == "view", F.col("at"))).over(earlier)

    # Views at one time count together: all of one page, or of several, so that any page finds another among them.
    own = Window.partitionBy("user_id", "day", "at")
    page = F.when(F.col("kind") == "view", F.col("page_url"))
    only = F.when(F.min(page).over(own) == F.max(page).over(own), F.min(page).over(own))
    marked = dealt.withColumns({"viewed": before("page_url"), "only": only, "views": F.count(page).over(own)})
    # Backwards in time: the next views, and the next ones after those that differ from them.
    back = Window.partitionBy("user_id", "day").orderBy(F.desc("at"))
    later = back.rangeBetween(Window.unboundedPreceding, -1)
    next_views = F.last(F.when(F.col("views") > 0, F.struct("at", "only")), ignorenulls=True).over(later)
    linked = marked.withColumn("next", next_views)
    changes = F.col("next").isNotNull() & ~(F.col("next.only").isNotNull() & F.col("next.only").eqNullSafe(F.col("only")))
    change = F.when((F.col("views") > 0) & changes, F.col("next.at"))
    until = back.rangeBetween(Window.unboundedPreceding, 0)
    # For views of a page, when the first view of another one follows.
    linked = linked.withColumn("other_at", F.last(change, ignorenulls=True).over(until))
    after = F.last(F.when(F.col("views") > 0, F.struct("at", "only", "other_at")), ignorenulls=True).over(later)
    clicks = linked.withColumn("after", after).where("kind = 'click' and viewed is not null")
    moved = F.when(F.col("after.only").eqNullSafe(F.col("page_url")), F.col("after.other_at")).otherwise(F.col("after.at"))

    def in_time(end: Column) -> Column:
        return F.coalesce(end - F.col("viewed") <= _DAY, F.lit(False))

    done = clicks.select("user_id", "page_url", in_time(F.col("at")).alias("clicked"), in_time(moved).alias("continued"))
    seen = steps.where("kind = 'view'").select("user_id", "page_url", F.lit(False).alias("clicked"), F.lit(False).alias("continued"))
    users = seen.unionByName(done).groupBy("user_id", "page_url").agg(F.max("clicked").alias("clicked"), F.max("continued").alias("continued"))
    return users.groupBy("page_url").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("clicked").alias("clickers"), F.count_if("continued").alias("continued")
    )


def page_moves(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """How often users moved from one page (``source``) to another (``target``), their events ordered by time, then page.

    Events are ordered within each user's days, and then the days' first and last pages, so a very active
    user's events are spread over many tasks.
    """
    visits = with_known_time(events, time_col).select("user_id", utc_date(time_col).alias("day"), F.struct(time_col, "page_url").alias("visit"))
    order = Window.partitionBy("user_id", "day").orderBy("visit")
    within = visits.select(F.lag("visit.page_url").over(order).alias("source"), F.col("visit.page_url").alias("target"))
    days = visits.groupBy("user_id", "day").agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
    between = days.select(
        F.lag("last.page_url").over(Window.partitionBy("user_id").orderBy("day")).alias("source"), F.col("first.page_url").alias("target")
    )
    return within.unionByName(between).where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def flow_rank(
    pages: DataFrame, moves: DataFrame, store: Callable[[DataFrame], DataFrame], damping: float = 0.85, close: float = 1e-4, steps: int = 6
) -> DataFrame:
    """Rank of every page (``page_url``) by where repeated moves lead; ranks sum to one.

    From a page no move leaves, and with a chance of one less ``damping`` from any page, the way goes on at any page. Both
    give every page the same, so ranks are in proportion to weights of one plus ``damping`` times the weight that
    moves bring. Every few ``steps`` the weights are written with ``store`` (which reads them back), until none has changed by
    more than the share ``close`` since the last time. They are then scaled to the sum that the solution would have if its
    weights were in the same proportions; their sum alone would take most of the steps to settle.

    Pages are numbered, since their names can be long. Moves are dealt to tasks by source once and kept there on disk,
    so that a step shuffles only numbers and weights.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = store(pages.where("page_url is not null").select("page_url", F.monotonically_increasing_id().alias("page")))
    sources, targets = (named.select(F.col("page_url").alias(c), F.col("page").alias(f"{c}_page")) for c in ("source", "target"))
    numbered = moves.join(sources, "source").join(targets, "target").select("source_page", "target_page", "moves")
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("source_page"))
    edges = store(numbered.select(F.col("source_page").alias("source"), F.col("target_page").alias("target"), share.alias("share")))
    left = edges.select(F.col("source").alias("page")).distinct().withColumn("left", F.lit(True))
    nodes = store(named.select("page").join(left, "page", "left").select("page", F.coalesce("left", F.lit(False)).alias("left")))
    n_pages = nodes.count()
    edges = edges.repartition(parts, "source").sortWithinPartitions("source").persist(StorageLevel.DISK_ONLY)
    weights, scale, total, change = nodes.withColumn("weight", F.lit(1.0)), 1 / (1 - damping), 1.0, 1.0
    while change > close:
        before = weights.select("page", (F.col("weight") * F.lit(scale)).alias("weight"))
        new = before
        for _ in range(steps):
            brought = edges.join(new.hint("merge"), F.col("source") == F.col("page")).groupBy("target").agg(
                F.sum(F.col("weight") * F.col("share")).alias("brought")
            )
            weight = 1.0 + damping * F.coalesce("brought", F.lit(0.0))
            new = nodes.join(brought, F.col("page") == F.col("target"), "left").select("page", "left", weight.alias("weight"))
        changed = F.max(F.abs(F.col("weight") - F.col("before")) / F.col("weight"))
        compared, seen = new.join(before.withColumnRenamed("weight", "before"), "page"), Observation()
        passed_on = F.sum(F.when(F.col("left"), F.col("weight")).otherwise(0.0))
        sums = F.sum("weight").alias("total"), passed_on.alias("passed_on"), changed.alias("change")
        weights = store(compared.observe(seen, *sums)).drop("before")
        total, change = seen.get["total"], seen.get["change"] or 0.0
        scale = n_pages / (total - damping * seen.get["passed_on"]) if total else 1.0
    edges.unpersist()
    return weights.join(named, "page").select("page_url", (F.col("weight") / F.lit(total)).alias("page_rank"))
