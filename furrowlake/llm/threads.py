"""Reconstruct threads from mail and forum messages whose only link to their parent is quoted text.

A message's parent is the source of most of the text it quotes. The latest source of each passage is scored first.
Other sources are looked up only through the rarest passages, without which no candidate can beat the best score so far
(a prefix filter). The result is exact, yet a ubiquitous footer is not joined to every message that contains it.

Reply order is computed by ranking each thread's Euler tour with pointer jumping (Tarjan and Vishkin, 1985). The number
of joins is logarithmic in the size of the longest thread, and no thread is ever collected into a single task.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    forall,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from furrowlake.llm.arrays import as_bytes, map_texts
from furrowlake.llm.frames import stored, assign_tiles
from furrowlake.llm.quotes import parse_message
from furrowlake.operators.ordered import (
    SkewAwareWindow,
    max_before,
    lag_value,
    sum_before,
)
from furrowlake.operators.sieve import KeySieve

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_PARSED_MESSAGE_SCHEMA = "struct<text: string, passages: array<struct<level: int, hash: long, weight: long>>>"
_PASSAGE_ARROW_TYPE = pa.struct(
    {"level": pa.int32(), "hash": pa.int64(), "weight": pa.int64()}
)
_ORDER_COLUMNS = ("sent", "digest", "node")

# The join for a passage with more quotations or sources than this is split across several tasks.
_TILE_ROWS = 512


def _parse_texts(texts: pa.Array) -> pa.Array:
    parsed = [parse_message(text.decode(errors="replace")) for text in as_bytes(texts)]
    return pa.array(
        parsed,
        pa.struct({"text": pa.string(), "passages": pa.list_(_PASSAGE_ARROW_TYPE)}),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message without a shuffle, adding a content ``digest`` and a unique ``node`` id.

    Quotations are reduced to hashes here, so quoted text, which is the bulk of a mail archive, is never shuffled.
    """
    is_integral = isinstance(messages.schema["sent"].dataType, IntegralType)
    sent = (
        col("sent").cast("long")
        if is_integral
        else unix_micros(col("sent").cast("timestamp"))
    )
    normalized = messages.select(
        "message_id", "forum", sent.alias("sent"), "role", "text"
    )
    enriched = normalized.withColumns(
        {
            "digest": xxhash64(*normalized.columns),
            "node": monotonically_increasing_id(),
            "parsed": map_texts("text", _parse_texts, _PARSED_MESSAGE_SCHEMA),
        }
    )
    return stored(
        enriched.select("message_id", "forum", "role", *_ORDER_COLUMNS, "parsed.*")
    )


def _find_traceable_quotations(passages: DataFrame) -> DataFrame:
    """Return each ``node``'s shallowest traceable quotation, if any, as the array ``quoted``, rarest passage first.

    Only passages with earlier sources are included, each with the source count (``writers``) and the latest ``source``.
    Original and quoted passages are processed in one ordered scan. On equal timestamps, quotations sort first.
    """
    is_original = col("level") == 0
    occurrences = passages.select(
        "passage",
        "sent",
        "node",
        (-col("level")).alias("height"),
        when(is_original, col("digest")).alias("digest"),
        when(~is_original, col("weight")).alias("weight"),
    )
    source = when(col("height") == 0, struct(*_ORDER_COLUMNS))
    return (
        SkewAwareWindow(occurrences, ["passage"], ["sent", "height", "node"])
        .scan(
            occurrences,
            source=max_before(source),
            writers=sum_before((col("height") == 0).cast("long")),
        )
        .filter("height < 0 AND source IS NOT NULL")
        .repartition("node")
        .groupBy("node", "sent", "height")
        .agg(
            sort_array(
                collect_list(struct("writers", "passage", "weight", "source"))
            ).alias("quoted")
        )
        .groupBy("node", "sent")
        .agg(max_by("quoted", "height").alias("quoted"))
    )


def _select_best_sources(
    candidates: DataFrame, quoted: DataFrame, originals: DataFrame
) -> DataFrame:
    """Select each ``node``'s ``best`` candidate: the ``source`` with the highest total ``weight``, latest on ties."""
    return (
        candidates.select("node", "source")
        .distinct()
        .join(quoted.select("node", "passage", "weight"), "node")
        .join(originals, ["passage", "source"], "left_semi")
        .groupBy("node", "source")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(F.max(struct("weight", "source")).alias("best"))
    )


def _resolve_ambiguous_parents(quoted: DataFrame, passages: DataFrame) -> DataFrame:
    """Resolve each ``node``'s ``parent`` by exactly scoring every source that could best match its ``quoted`` passages.

    ``reach`` is an upper bound on the score of a source that contains a passage but no rarer one: the weight of that
    passage plus the weights of all more common ones.
    """
    unquoted = KeySieve(quoted, ["passage"]).caught(passages.filter("level = 0"))
    originals = stored(
        unquoted.select("passage", struct(*_ORDER_COLUMNS).alias("source"))
    )
    best = stored(_select_best_sources(quoted, quoted, originals))
    max_score = F.sum("weight").over(
        Window.partitionBy("node").orderBy(desc("writers"), desc("passage"))
    )
    may_improve = struct(col("reach").alias("weight"), "source") > col("best")
    probes = stored(
        quoted.withColumn("reach", max_score)
        .join(best, "node")
        .filter(may_improve & (col("writers") > 1))
    )
    if not probes.isEmpty():
        combined = probes.unionByName(originals, allowMissingColumns=True).withColumn(
            "is_quoted", isnotnull("node")
        )
        salt = xxhash64("node", "source")
        tiles = assign_tiles(
            combined,
            "passage",
            side="is_quoted",
            draw=salt,
            weight=lit(1),
            limit=_TILE_ROWS,
        )
        sources = tiles.filter("NOT is_quoted").select("passage", "tile", "source")
        pairs = (
            tiles.filter("is_quoted").drop("source").join(sources, ["passage", "tile"])
        )
        alternatives = _select_best_sources(
            pairs.filter(may_improve & (col("source.sent") < col("sent"))),
            quoted,
            originals,
        )
        best = best.union(alternatives).groupBy("node").agg(F.max("best").alias("best"))
    return best.select("node", col("best.source.node").alias("parent"))


def _resolve_parents(passages: DataFrame) -> DataFrame:
    """Resolve each ``node``'s ``parent``, if any: the source of most of its shallowest traceable quotation.

    The latest source of the rarest passage is accepted without further scoring if it is the latest source of every
    passage, or if its weight exceeds the maximum possible for any other source.
    """
    candidate = col("quoted")[0]["source"]["node"]

    def sum_weights(predicate: Callable[[Column], Column]) -> Column:
        return aggregate(
            F.filter("quoted", predicate)["weight"],
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    def is_from_candidate(passage: Column) -> Column:
        return passage["source"]["node"] == candidate

    max_other_weight = sum_weights(
        lambda passage: ~is_from_candidate(passage) | (passage["writers"] > 1)
    )
    is_resolved = forall("quoted", is_from_candidate) | (
        sum_weights(is_from_candidate) > max_other_weight
    )
    result_cols = when(is_resolved, candidate).alias("parent"), when(
        ~is_resolved, col("quoted")
    ).alias("quoted")
    quotations = stored(
        _find_traceable_quotations(passages).select("node", "sent", *result_cols)
    )
    resolved = quotations.filter(isnotnull("parent")).select("node", "parent")
    ambiguous = quotations.select("node", "sent", inline("quoted"))
    return (
        resolved
        if ambiguous.isEmpty()
        else resolved.union(_resolve_ambiguous_parents(ambiguous, passages))
    )


def _build_reply_edges(parsed: DataFrame) -> DataFrame:
    """Resolve parents from outermost quotations, falling back to nested quotations only for unresolved messages."""
    outermost = zeroifnull(array_min(array_remove("passages.level", 0)))
    timestamped = parsed.filter(isnotnull("sent")).withColumn("outermost", outermost)

    def explode_passages(nodes: DataFrame) -> DataFrame:
        passages = nodes.select(
            "forum", "outermost", *_ORDER_COLUMNS, inline("passages")
        )
        return passages.withColumn("passage", xxhash64("forum", "hash")).drop(
            "forum", "hash"
        )

    direct_edges = stored(
        _resolve_parents(explode_passages(timestamped).filter("level <= outermost"))
    )
    nested = timestamped.filter(array_max("passages.level") > col("outermost"))
    unresolved = stored(nested.select("node").join(direct_edges, "node", "left_anti"))
    nested_quotes = stored(
        explode_passages(nested.join(unresolved, "node", "left_semi")).filter(
            "level > outermost"
        )
    )
    sources = KeySieve(nested_quotes, ["passage"]).caught(
        explode_passages(timestamped).filter("level = 0")
    )
    return direct_edges.union(_resolve_parents(nested_quotes.unionByName(sources)))


def _build_euler_tour(nodes: DataFrame, replies: DataFrame) -> DataFrame:
    """Build each thread's Euler tour: an entry and an exit step per message, with ``back`` as the previous step."""

    def entry_id(node_col: str) -> Column:
        return 2 * col(node_col)

    def make_step(
        step_id: Column, prev_id: Column, entered: int, depth_delta: int
    ) -> Column:
        deltas = (
            lit(entered).cast("long").alias("entered"),
            lit(depth_delta).cast("long").alias("depth"),
        )
        return struct(
            step_id.alias("step"),
            prev_id.alias("back"),
            *deltas,
            col("digest").alias("thread_id"),
        )

    siblings = SkewAwareWindow(replies, ["parent"], _ORDER_COLUMNS).scan(
        replies, elder=lag_value("node")
    )
    last_replies = (
        replies.groupBy("parent")
        .agg(F.max(struct(*_ORDER_COLUMNS))["node"])
        .toDF("node", "youngest")
    )
    entry_step = make_step(
        entry_id("node"), coalesce(entry_id("elder") + 1, entry_id("parent")), 1, 1
    )
    exit_step = make_step(
        entry_id("node") + 1,
        coalesce(entry_id("youngest") + 1, entry_id("node")),
        0,
        -1,
    )
    return (
        nodes.select("node", "digest")
        .join(siblings.select("node", "parent", "elder"), "node", "left")
        .join(last_replies, "node", "left")
        .select(inline(array(entry_step, exit_step)))
    )


def _compute_tour_prefix_sums(tour: DataFrame) -> DataFrame:
    """Compute prefix sums of ``entered`` and ``depth`` along each tour, and propagate its first step's ``thread_id``.

    Each iteration doubles the distance a pointer spans. No two steps point to the same step, so the join has no hot
    key. A step is excluded from later iterations once it has reached the start of its tour and nothing points to it,
    so one long thread does not force all the short ones through extra iterations.
    """
    jumped = expr(
        "struct(own.step, far.back, own.entered + far.entered AS entered, own.depth + far.depth AS depth,"
        " far.thread_id, false AS is_settled)"
    )
    finished = struct(
        *(col(f"far.{name}") for name in tour.columns),
        isnull("own.step").alias("is_settled"),
    )
    output_rows = array(
        when(isnotnull("own.step"), jumped), when(isnull("far.back"), finished)
    )
    tour, converged = stored(tour), []
    while not (active := tour.filter(isnotnull("back"))).isEmpty():
        joined = tour.alias("far").join(
            active.alias("own"), col("own.back") == col("far.step"), "left"
        )
        updated = stored(joined.select(inline(output_rows)).filter(isnotnull("step")))
        converged.append(updated.filter("is_settled").drop("is_settled"))
        tour = updated.filter("NOT is_settled").drop("is_settled")
    return reduce(DataFrame.union, converged, tour)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Group ``messages`` (``message_id``, ``forum``, ``sent``, ``role``, ``text``) into threads, one row per message.

    A message's parent is the earlier message in the same forum that it quotes the most, with ties going to the latest.
    If its outermost quotation cannot be traced, nested quotations link it to its nearest known ancestor; if none can
    be traced, it starts a thread. ``sent`` is a timestamp or an integer. ``turn`` is the 0-based position in a
    pre-order traversal of the thread, with siblings ordered by time. The result also has ``thread_id``, ``depth``
    (0-based), ``parent_id``, and ``text`` with quotations removed.

    Duplicate rows are dropped and other columns are ignored. A null text is treated as empty, and a null forum as a
    forum of its own. Messages with the same timestamp cannot reply to each other and are ordered by content hash.
    A message with no timestamp forms its own thread. Texts are never truncated, and empty input produces empty output.
    """
    parsed = _parse_messages(messages)
    # Deduplicate by keeping the highest node id, which is also the one that quotations resolve to.
    nodes = stored(
        parsed.groupBy("message_id", "forum", "sent", "digest").agg(
            F.max("node").alias("node")
        )
    )
    replies = stored(
        _build_reply_edges(parsed).join(nodes.select(*_ORDER_COLUMNS), "node")
    )
    parent_ids = nodes.select(
        col("node").alias("parent"), col("message_id").alias("parent_id")
    )
    positions = stored(
        _compute_tour_prefix_sums(_build_euler_tour(nodes, replies))
        .filter("step % 2 = 0")
        .selectExpr(
            "step div 2 AS node",
            "thread_id",
            "entered - 1 AS turn",
            "depth - 1 AS depth",
        )
        .join(
            replies.join(parent_ids, "parent").select("node", "parent_id"),
            "node",
            "left",
        )
    )
    columns = [
        "forum",
        "thread_id",
        "turn",
        "depth",
        "message_id",
        "parent_id",
        "role",
        "text",
    ]
    return parsed.join(positions, "node").select(columns)


def with_chat_format(
    turns: DataFrame, template: str = CHAT_TEMPLATE, default_role: str = "user"
) -> DataFrame:
    """Add ``chat``: role and text in a printf ``template``. Concatenate it in turn order for a thread's transcript."""
    return turns.withColumn(
        "chat", format_string(template, coalesce("role", lit(default_role)), "text")
    )
