"""Convert reply trees into training conversations using only DataFrame operations.

Each root-to-leaf path is identified by its leaf. Pointer doubling with self-joins advances each
message's ancestor pointer to the root, computing every path's length and score in O(log depth)
iterations. The paths are ranked, and the same pointers are used to expand only the selected ones.
These joins shuffle keys rather than text; the texts are joined once, at the end.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    every,
    inline,
    left,
    length,
    lit,
    nanvl,
    nullif,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.llm import chat_template
from rollbook.llm.documents import sanitize_text
from rollbook.llm.execution import materialize, salted_join
from rollbook.operators.ordering import OrderedGroups

_MESSAGE_KEY = ["tree_id", "message_id"]
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def turns_to_replies(conversations: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into messages that each reply to the previous row.

    All rows are kept, including duplicates. Rows are ordered by turn, then role and text, with nulls last.
    """
    # Break ties on a text prefix and hash to avoid shuffling full texts when only parent links are needed.
    sort_keys = ["turn", "role", left("text", lit(16)), xxhash64("text")]
    window = Window.partitionBy("conv_id").orderBy(*map(asc_nulls_last, sort_keys))
    numbered = conversations.select(
        "conv_id", row_number().over(window), "role", "text"
    )
    messages = numbered.toDF(*_MESSAGE_KEY, "role", "text")
    return messages.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def _nodes(messages: DataFrame) -> DataFrame:
    """Return ``tree_id, message_id, ancestor, depth, total, is_leaf``, with the parent as the initial ancestor."""
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    attributes = struct(score.alias("score"), "parent_id")
    node_refs = array(
        struct(col("message_id"), attributes.alias("own")),
        struct(col("parent_id").alias("message_id"), lit(None).alias("own")),
    )
    return (
        messages.select("tree_id", inline(node_refs))
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max("own").alias("own"), every(col("own").isNotNull()).alias("is_leaf"))
        .filter(col("own").isNotNull())
        .selectExpr(
            *_MESSAGE_KEY,
            "own.parent_id AS ancestor",
            "1L AS depth",
            "own.score AS total",
            "is_leaf",
        )
    )


def _double_pointers(nodes: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, summing depths and scores. Nodes resolved to their root have a null ancestor.

    Resolved nodes that no other node references are no longer needed and are dropped, so each step
    processes only the trees that are deep enough to require it.
    """
    join_keys = ["tree_id", "ancestor"]
    unresolved = nodes.dropna(subset="ancestor")
    ref_counts = unresolved.groupBy(*join_keys).count()
    referenced = nodes.join(
        ref_counts.withColumnRenamed("ancestor", "message_id"),
        _MESSAGE_KEY,
        "left_semi",
    )
    ancestors = referenced.select(
        "tree_id", col("message_id").alias("ancestor"), struct("*").alias("above")
    )
    joined = salted_join(unresolved, ancestors, ref_counts, "left")
    sums = [
        (col(name) + coalesce(f"above.{name}", lit(0))).alias(name)
        for name in ("depth", "total")
    ]
    return joined.select(*_MESSAGE_KEY, "above.ancestor", *sums, "is_leaf").unionByName(
        referenced.filter("ancestor IS NULL")
    )


def _build_ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where table ``k`` points ``2**k`` levels up. Only cycles stay unresolved in the last."""
    tables = [materialize(_nodes(messages))]
    previous_count = None
    while (unresolved_count := tables[-1].dropna(subset="ancestor").count()) not in (
        0,
        previous_count,
    ):
        tables.append(materialize(_double_pointers(tables[-1])))
        previous_count = unresolved_count
    return tables


def _select_top_leaves(leaves: DataFrame, max_branches: int | None) -> DataFrame:
    """Return each tree's top leaves with their rank as ``branch``, without sending a skewed tree to one task.

    For small limits, Spark applies the window group limit in each task before the shuffle. Otherwise,
    skewed trees are ranked in ordered segments.
    """
    sort_keys = [desc("path_score"), desc("depth"), "message_id"]
    if max_branches is not None and max_branches <= int(
        leaves.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        ranked = leaves.withColumn(
            "branch",
            row_number().over(Window.partitionBy("tree_id").orderBy(*sort_keys)),
        )
    else:
        with_counts = (
            OrderedGroups.of(leaves, ["tree_id"], sort_keys)
            .with_sum_before("better", lit(1))
            .rows()
        )
        ranked = with_counts.withColumn("branch", (col("better") + 1).cast("int"))
    return (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return ``tree_id, branch, leaf_id, path_score, position, message_id`` for each message on the top paths.

    Paths are ranked within their tree by mean message score, then by length (both descending), then
    by leaf id. ``branch`` is that rank, from 1 to ``max_branches``; ``None`` keeps all paths.
    """
    tables = _build_ancestor_tables(messages.dropna(subset=_MESSAGE_KEY))
    leaves = reduce(DataFrame.unionByName, tables).filter(
        "is_leaf AND ancestor IS NULL"
    )
    ranked = _select_top_leaves(
        leaves.withColumn("path_score", col("total") / col("depth")), max_branches
    )
    leaf_columns = [
        col("message_id").alias("leaf_id"),
        "path_score",
        (col("depth") - 1).alias("position"),
        "message_id",
    ]
    top_leaves = materialize(ranked.select("tree_id", "branch", *leaf_columns))

    # Expand from the largest jump to the smallest. Each path enters at the largest jump that fits its length.
    position = col("position")
    path_columns = top_leaves.columns[:-2]
    path_nodes = top_leaves.limit(0)
    for level, table in reversed(list(enumerate(tables[:-1]))):
        jumps = table.dropna(subset="ancestor").select(
            *_MESSAGE_KEY, col("ancestor").alias("target")
        )
        current = struct("position", "message_id")
        ancestor = struct(
            (position - 2**level).alias("position"), col("target").alias("message_id")
        )
        path_nodes = path_nodes.union(
            top_leaves.filter(shiftright(position, level) == 1)
        ).join(jumps, _MESSAGE_KEY, "left")
        path_nodes = path_nodes.select(
            *path_columns, inline(array(current, ancestor))
        ).filter(position >= 0)
    return path_nodes.union(top_leaves.filter(position == 0))


def format_reply_trees(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Apply the chat template to each path from ``select_best_paths``, returning one row per path.

    The input columns are ``tree_id, message_id, parent_id, role, text, score``, and the output columns
    are ``tree_id, branch, leaf_id, path_score, formatted, loss_spans``. A loss span gives the zero-based
    ``start`` and the ``length``, in code points, of one assistant text in ``formatted``.

    A message whose parent is null or missing is a root. Messages with a null tree or message id, and
    those in or below a cycle, are excluded. A null role or text is treated as empty and a null score
    as 0. Texts are never truncated. Rows with duplicate ids are merged, taking the maximum score and
    the maximum (role, text) pair. Other columns are ignored, and empty input produces empty output.
    """
    content = struct(sanitize_text("role").alias("role"), sanitize_text().alias("text"))
    contents = messages.groupBy(*_MESSAGE_KEY).agg(F.max(content).alias("content"))
    role = col("content.role")
    path_key = ["tree_id", "branch", "leaf_id"]
    path_messages = select_best_paths(messages, max_branches).join(
        contents, _MESSAGE_KEY
    )
    turns = path_messages.select(
        *path_key,
        "path_score",
        "position",
        (role == chat_template.ASSISTANT).alias("learned"),
        chat_template.turn_prefix(role).alias("opening"),
        chat_template.escape_control_tokens(col("content.text")).alias("body"),
        chat_template.turn_suffix(role).alias("closing"),
    )

    turn_text = concat("opening", "body", "closing")
    preceding_turns = (
        Window.partitionBy(*path_key)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = (
        len(chat_template.BOS_TOKEN)
        + coalesce(F.sum(length(turn_text)).over(preceding_turns), lit(0))
        + length("opening")
    )
    loss_span = when(
        col("learned"),
        struct(start.cast("int").alias("start"), length("body").alias("length")),
    )
    sorted_turns = sort_array(collect_list(struct("position", "written")))
    return (
        turns.select(
            *path_key,
            "path_score",
            "position",
            turn_text.alias("written"),
            loss_span.alias("span"),
        )
        .groupBy(*path_key)
        .agg(
            F.max("path_score").alias("path_score"),
            concat(
                lit(chat_template.BOS_TOKEN), array_join(sorted_turns.written, "")
            ).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
