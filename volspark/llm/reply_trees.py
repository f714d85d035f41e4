"""Convert reply trees to formatted conversations using only DataFrame operations.

Each message has a ``tree_id``, a ``message_id`` scoped to its tree, a ``parent_id``, a ``role``, a
``text`` and a ``score``. Traversal uses pointer jumping: each self-join doubles the distance
covered, so a thread of a thousand replies takes ten joins. The self-joins carry only ids and sums;
message text is joined at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.expressions import CUMULATIVE_FRAME, comma_separated, over
from volspark.llm.chat_template import TURN_END, turn_suffix, escape, turn_prefix
from volspark.llm.frames import MAX_BROADCAST_KEYS, top_n_per_key
from volspark.operators.joins import broadcast_if_small
from volspark.operators.rows import aggregate_by, union_all
from volspark.runtime import checkpoint

_NODE_KEY = ("tree_id", "node")
_PATH_KEY = ("tree_id", "branch", "leaf_id", "score")
_STRUCTURE_COLUMNS = ("above", "own_score")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert linear conversations to messages, each replying to the previous row by ``turn``.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken
    by role and a hash of the text.
    """
    turn_window = over(
        ["tree_id"], ["turn NULLS LAST", "role NULLS LAST", "xxhash64(text)"]
    )
    renamed = turns.selectExpr("conv_id AS tree_id", "turn", "role", "text")
    numbered = renamed.selectExpr(
        "tree_id", f"row_number() {turn_window} AS message_id", "role", "text"
    )
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_role: str = "assistant",
    train_turn_end: bool = False,
    large_tree: int = 10_000,
) -> DataFrame:
    """Return each tree's top root-to-leaf paths as ``formatted`` text with ``loss_spans``.

    Paths are ranked by mean ``score``, with ties broken by the smaller ``leaf_id``. The top
    ``branches`` paths are kept, with their 1-based rank in ``branch``. Each loss span covers the
    text of one ``trained_role`` message, plus its end marker if ``train_turn_end`` is set. Offsets
    are 0-based and given in both characters and UTF-8 bytes. Text is shuffled once, by tree; trees
    with more than ``large_tree`` messages are first pruned to their selected paths, with the work
    distributed across all tasks.

    A null role or text is treated as empty, and a null or NaN score as 0. A message with a null or
    missing parent is a root. Messages with a null id, messages in a cycle and descendants of a
    cycle are excluded. Duplicate ids are deduplicated by keeping the first message ordered by
    parent, score, role and text. A null ``tree_id`` is treated as a regular tree. Long texts are
    not truncated. Extra columns are ignored, and empty input produces empty output.
    """
    nodes = messages.selectExpr(
        "tree_id",
        "message_id AS node",
        "parent_id AS above",
        "coalesce(nanvl(double(score), NULL), 0) AS own_score",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).where("node IS NOT NULL")
    edges = checkpoint(
        top_n_per_key(
            nodes.select(*_NODE_KEY, *_STRUCTURE_COLUMNS), _NODE_KEY, _STRUCTURE_COLUMNS
        )
    )
    resolved, jump_tables = _compute_depths_and_scores(edges)
    path_nodes = _build_paths(
        resolved,
        _select_top_leaves(resolved, edges, max(branches, 2)),
        jump_tables,
        branches,
    )
    pruned_nodes = _prune_large_trees(nodes, edges, path_nodes, large_tree)
    return _format_paths(
        _with_contents(path_nodes, pruned_nodes), trained_role, train_turn_end
    )


def _join_in_tree(rows: DataFrame, other: DataFrame, how: str, *on: str) -> DataFrame:
    """Join on ``tree_id`` (null-safe) and the additional join keys in ``on``."""
    key_aliases = {name: f"other_{name}" for name in ("tree_id", *on)}
    conditions = [
        F.expr("tree_id <=> other_tree_id"),
        *(F.expr(f"{n} = other_{n}") for n in on),
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _compute_depths_and_scores(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the ``depth`` and ``total`` score of every node that is reachable from a root.

    Return the resolved nodes and one ancestor jump table per iteration.

    Before iteration k, an unresolved row covers ``2 ** k`` messages, and ``above`` points to the
    next ancestor. Resolved nodes stay in the joins only while their tree has unresolved nodes, so
    the extra iterations for a deep thread process only that thread's messages.
    """
    current = edges.selectExpr(*_NODE_KEY, "above", "1L AS depth", "own_score AS total")
    resolved_batches = []
    active_resolved = current.limit(0)
    jump_tables = []
    previous_count = None
    while True:
        resolved_batches.append(current.where("above IS NULL"))
        unresolved = current.where("above IS NOT NULL")
        count = unresolved.count()
        # Each iteration resolves at least one node, unless only cycles remain.
        if count in (0, previous_count):
            return union_all(resolved_batches), jump_tables
        jump_tables.append(unresolved.select(*_NODE_KEY, "above"))
        tree_ids = unresolved.select("tree_id").distinct()
        active_trees = (
            F.broadcast(tree_ids) if count <= MAX_BROADCAST_KEYS else tree_ids
        )
        active_resolved = checkpoint(
            _join_in_tree(
                active_resolved.union(resolved_batches[-1]), active_trees, "semi"
            )
        )
        ancestors = active_resolved.union(unresolved).toDF(
            "tree_id", "above", "next", "rise", "gain"
        )
        advanced = _join_in_tree(unresolved, ancestors, "left", "above").selectExpr(
            *_NODE_KEY,
            "next AS above",
            "depth + coalesce(rise, 0) AS depth",
            "total + coalesce(gain, 0) AS total",
        )
        current = checkpoint(advanced)
        previous_count = count


def _select_top_leaves(resolved: DataFrame, edges: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` leaves per tree. A leaf is a resolved node with no children."""
    parents = edges.where("above IS NOT NULL").selectExpr("tree_id", "above AS node")
    node_stats = aggregate_by(
        union_all([resolved, parents]),
        _NODE_KEY,
        "max(total / depth) AS score",
        "min(coalesce(depth, 0)) - 1 AS position",
    )
    leaves = node_stats.where("position >= 0").selectExpr("*", "node AS leaf_id")
    return checkpoint(
        top_n_per_key(leaves, ["tree_id"], ["score DESC", "leaf_id"], count, "branch")
    )


def _build_paths(
    resolved: DataFrame, leaves: DataFrame, jump_tables: list[DataFrame], branches: int
) -> DataFrame:
    """Return every node on the selected paths with its ``position``.

    In a single-leaf tree, positions follow directly from the computed depths. Only branching trees
    need path expansion.
    """
    branching_trees = broadcast_if_small(leaves.where("branch = 2").select("tree_id"))
    selected_leaves = leaves.where(f"branch <= {branches}")
    linear_paths = broadcast_if_small(
        _join_in_tree(selected_leaves, branching_trees, "anti").select(*_PATH_KEY)
    )
    node_positions = resolved.selectExpr(*_NODE_KEY, "depth - 1 AS position")
    expanded_paths = _expand_leaf_paths(
        _join_in_tree(selected_leaves, branching_trees, "semi"), jump_tables
    )
    return expanded_paths.unionByName(
        _join_in_tree(node_positions, linear_paths, "inner")
    )


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into all nodes on its path using binary lifting.

    Each node is reached by power-of-two jumps that sum to its distance from the leaf. A path is
    included in the joins starting at the largest jump that fits its length.
    """
    leaves = checkpoint(leaves).select(*_PATH_KEY, "node", "position")
    path_nodes = leaves.limit(0)
    max_position = leaves.selectExpr("max(position)").first()[0] or 0
    for level in reversed(range(max_position.bit_length())):
        ancestor_expr = (
            f"named_struct('node', above, 'position', position - {2**level})"
        )
        active_nodes = path_nodes.union(
            leaves.where(f"shiftright(position, {level}) = 1")
        )
        path_nodes = (
            _join_in_tree(active_nodes, jump_tables[level], "left", "node")
            .selectExpr(
                *_PATH_KEY, f"inline(array(struct(node, position), {ancestor_expr}))"
            )
            .where("position >= 0")
        )
    return checkpoint(path_nodes.union(leaves.where("position = 0")))


def _prune_large_trees(
    nodes: DataFrame, edges: DataFrame, path_nodes: DataFrame, large_tree: int
) -> DataFrame:
    tree_sizes = edges.groupBy("tree_id").count()
    large_tree_ids = broadcast_if_small(
        tree_sizes.where(f"count > {large_tree}").select("tree_id")
    )
    if large_tree_ids.isEmpty():
        return nodes
    selected_nodes = _join_in_tree(
        _join_in_tree(nodes, large_tree_ids, "semi"), path_nodes, "semi", "node"
    )
    return _join_in_tree(nodes, large_tree_ids, "anti").unionByName(selected_nodes)


def _with_contents(path_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach the role and text to each path node.

    Unlike a join on node, a union of both sides partitioned by tree keeps each path in one task.
    """
    steps = path_nodes.selectExpr(
        "tree_id", "node", f"struct({comma_separated(_PATH_KEY[1:])}, position) AS step"
    )
    content_expr = (
        f"struct({comma_separated(_STRUCTURE_COLUMNS)}, role, text) AS content"
    )
    contents = nodes.selectExpr("tree_id", "node", content_expr)
    combined = union_all(side.repartition("tree_id") for side in (steps, contents))
    grouped = aggregate_by(
        combined,
        ["tree_id", "node"],
        "collect_list(step) AS steps",
        "min(content) AS content",
    )
    return grouped.selectExpr(
        "tree_id", "inline(steps)", "content.role", "content.text"
    )


def _format_paths(
    path_nodes: DataFrame, trained_role: str, train_turn_end: bool
) -> DataFrame:
    turns = path_nodes.select(
        *_PATH_KEY,
        "position",
        (F.col("role") == trained_role).alias("is_trained"),
        F.expr(f"{turn_prefix('role')} AS opening"),
        F.expr(f"concat({escape('text')}, {turn_suffix()}) AS rest"),
    )
    masked_suffix_length = 1 if train_turn_end else len(TURN_END) + 1
    cumulative_window = over(_PATH_KEY[:2], ["position"], CUMULATIVE_FRAME)
    span_fields = [
        f"sum({length_fn}(opening) + {length_fn}(rest)) {cumulative_window} - {length_fn}(rest) AS {prefix}start,"
        f" bigint({length_fn}(rest) - {masked_suffix_length}) AS {prefix}length"
        for prefix, length_fn in (("", "length"), ("byte_", "octet_length"))
    ]
    turns_with_spans = turns.selectExpr(
        "*", f"struct({comma_separated(span_fields)}) AS span"
    )
    sorted_turns_expr = (
        "sort_array(collect_list(struct(position, concat(opening, rest) AS turn))).turn"
    )
    return aggregate_by(
        turns_with_spans,
        _PATH_KEY,
        "count(*) AS n_turns",
        f"array_join({sorted_turns_expr}, '') AS formatted",
        "sort_array(collect_list(if(is_trained, span, NULL))) AS loss_spans",
    )
