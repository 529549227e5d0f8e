"""Convert chat logs with tool use to ordered, validated, canonical JSON, using only Spark SQL.

A log has the columns `conv_id`, `turn`, `role` and `text`. For two roles, the text is JSON:

    tool_call    {"id": "c2", "name": "refund", "arguments": {...}, "depends_on": ["c1"]}
    tool_result  {"id": "c2", "content": ...}

Logs are written in completion order, so a result may precede its call, and a call may precede the
results it depends on. A model trained on that order would learn to emit results before calls.

Only tool messages go through the joins. The other messages, which contain most of the text, are
shuffled just once, when they are grouped by conversation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.json_schema import find_violations
from trastienda.llm.tasks import staged
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordered import sum_preceding

CALL, RESULT = "tool_call", "tool_result"

# Messages with a null turn sort last.
_NULL_TURN_SENTINEL = 2**63 - 1
_SORT_COLUMNS = ["after_turn", "delay", "turn_order", "tie"]


def link_messages(log: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results, then order and validate the messages.

    Returns one row per distinct message: `conv_id`, `position`, `turn`, `role`, `json` and
    `problems`. Messages are ordered by turn, except that a result is moved after its call, and a
    call after its dependencies and their results. `json` has sorted keys, no spaces and no null
    fields, and results are enriched with the tool's `name`. `schemas` maps each tool name to the
    JSON Schema of its arguments.

    Invalid messages are flagged, never dropped. `problems` lists `malformed` (not a JSON object
    with an id), `duplicate_id` (only the first occurrence of an id is linked), `unanswered`,
    `orphan_result`, `unknown_dependency`, `cycle`, `unknown_tool` and argument schema violations.

    Identical rows are deduplicated. Null is treated as a regular conversation id, and null turns
    sort last. Ties within a turn are broken by a hash of the role and text.
    """
    numbered = _assign_positions(_annotate_messages(log, schemas))
    return numbered.select("conv_id", "position", "turn", "role", "json", "problems")


def format_conversations(
    log: DataFrame, schemas: Mapping[str, Mapping], part_messages: int = 1000
) -> DataFrame:
    """Serialize the messages of `link_messages` as one `json` document per conversation.

    To bound row size, a conversation with more than `part_messages` messages is split into multiple
    rows, numbered from 0 in `part`. The other columns are `conv_id`, `n_messages`, `n_calls`,
    `n_results`, the distinct `problems`, and `valid`, which is true if the part has no problems.
    """
    messages = _annotate_messages(log, schemas).withColumn(
        "conv", F.xxhash64("conv_id")
    )
    # Only conversations that may exceed one part need distributed row numbering.
    conv_sizes = log.groupBy(F.xxhash64("conv_id").alias("conv")).count()
    long_convs = staged(
        conv_sizes.filter(F.col("count") > part_messages).select("conv")
    )
    single_part = lookup_join(
        messages, long_convs, ["conv"], "left_anti", spread_by="tie"
    )
    parts = [single_part.withColumn("part", F.lit(0).cast("bigint"))]
    if not long_convs.isEmpty():
        numbered = _assign_positions(
            lookup_join(messages, long_convs, ["conv"], "left_semi", spread_by="tie")
        )
        parts.append(
            numbered.withColumn("part", F.expr(f"position DIV {part_messages}"))
        )
    return union_by_name(map(_serialize_parts, parts))


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add their `position`. Scales to conversations of any length."""
    distinct = staged(messages.distinct()).withColumn("one", F.lit(1))
    return sum_preceding(distinct, ["conv_id"], _SORT_COLUMNS, "one", "position")


def _serialize_parts(messages: DataFrame) -> DataFrame:
    """Aggregate messages into one row per conversation `part`. Part size must be bounded."""
    message = F.struct(*_SORT_COLUMNS, "role", "json", "problems")
    parts = messages.groupBy("conv_id", "part").agg(
        F.collect_set(message).alias("messages")
    )

    def count_messages(role: str) -> Column:
        return F.size(F.filter("messages", lambda msg: msg["role"] == role)).cast(
            "bigint"
        )

    problems = F.sort_array(F.array_distinct(F.flatten("messages.problems")))
    messages_json = F.array_join(F.sort_array("messages")["json"], ",")
    return parts.select(
        "conv_id",
        "part",
        F.size("messages").cast("bigint").alias("n_messages"),
        count_messages(CALL).alias("n_calls"),
        count_messages(RESULT).alias("n_results"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
    )


def _annotate_messages(log: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return each message with its `json`, `problems` and `_SORT_COLUMNS`. Duplicates may remain."""
    messages = log.select(
        "conv_id", F.col("turn").cast("bigint"), "role", "text"
    ).withColumns(
        {
            "turn_order": F.coalesce("turn", F.lit(_NULL_TURN_SENTINEL)),
            "tie": F.xxhash64("conv_id", "turn", F.isnull("role"), "role", "text"),
        }
    )
    is_tool = F.col("role").eqNullSafe(CALL) | F.col("role").eqNullSafe(RESULT)
    tool_messages = _join_call_graph(
        staged(_parse_tool_messages(messages.filter(is_tool).distinct(), schemas))
    )
    return union_by_name([tool_messages, messages.filter(~is_tool)]).select(
        "conv_id",
        "turn",
        "role",
        _canonical_json().alias("json"),
        _validation_problems().alias("problems"),
        F.coalesce("place.turn_order", "turn_order").alias("after_turn"),
        F.zeroifnull("place.delay").alias("delay"),
        "turn_order",
        "tie",
    )


def _join_call_graph(messages: DataFrame) -> DataFrame:
    """Enrich parsed tool messages with pairing, ordering and error flags from the call graph."""
    well_formed = messages.filter(F.isnotnull("node"))
    first_seen = F.min(F.struct("turn_order", "tie", "name", "partner", "needs")).alias(
        "first"
    )
    nodes = staged(
        well_formed.groupBy("node").agg(first_seen).select("node", "first.*")
    )
    dependencies = nodes.select("node", "turn_order", F.inline("needs"))
    predecessors = nodes.selectExpr("node AS before", "turn_order AS before_turn")
    edges = staged(_shuffle_hash_join(dependencies, predecessors, ["before"], "node"))
    reordered, cyclic = _resolve_topological_order(
        edges.filter(F.isnotnull("before_turn"))
    )

    dangling = edges.filter("required AND before_turn IS NULL")
    attrs = union_by_name(
        [
            nodes.selectExpr("node", "tie AS first"),
            nodes.selectExpr(
                "partner AS node", "name AS partner_name", "true AS paired"
            ),
            reordered.select("node", F.col("place").dropFields("trail").alias("place")),
            cyclic,
            dangling.selectExpr("node", "true AS dangling"),
        ]
    )
    node_attrs = attrs.groupBy("node").agg(
        *(F.max(name).alias(name) for name in attrs.columns[1:])
    )
    linked = _shuffle_hash_join(well_formed, node_attrs, ["node"], "tie")
    linked = linked.withColumn("place", F.expr("IF(tie = first, place, NULL)"))
    return union_by_name([linked, messages.filter(F.isnull("node"))])


def _parse_tool_messages(
    messages: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Parse each tool message, adding its call graph `node`, `partner` and dependencies (`needs`).

    `text` is retained only for malformed messages, which have a null `node`.
    """
    is_call = F.col("role") == CALL
    with_body = messages.withColumn("body", F.try_parse_json("text"))

    def get_field(name: str, data_type: str) -> Column:
        return F.try_variant_get("body", f"$.{name}", data_type)

    def node_key(role: Column, call_id: Column) -> Column:
        key = F.to_json(F.array(F.col("conv_id").cast("string"), role, call_id))
        return F.when(call_id.isNotNull(), key)

    def build_edge(role: str, call_id: Column) -> Column:
        predecessor = node_key(F.lit(role), call_id).alias("before")
        return F.struct(predecessor, F.lit(role == CALL).alias("required"))

    call_id = get_field("id", "string")
    name = F.when(is_call, get_field("name", "string"))
    dep_ids = F.array_distinct(
        F.array_compact(get_field("depends_on", "array<string>"))
    )
    dep_edges = F.transform(
        dep_ids, lambda x: F.array(build_edge(CALL, x), build_edge(RESULT, x))
    )
    edges = F.when(is_call, F.flatten(dep_edges)).otherwise(
        F.array(build_edge(CALL, call_id))
    )
    arguments = F.coalesce(get_field("arguments", "variant"), F.parse_json(F.lit("{}")))
    payload = F.when(is_call, arguments).otherwise(get_field("content", "variant"))
    checks = (
        F.when(name == tool, find_violations(arguments, schemas[tool]))
        for tool in schemas
    )
    return with_body.select(
        *messages.drop("text").columns,
        F.when(call_id.isNull(), F.col("text")).alias("text"),
        call_id.alias("call_id"),
        name.alias("name"),
        node_key(F.col("role"), call_id).alias("node"),
        node_key(F.when(is_call, RESULT).otherwise(CALL), call_id).alias("partner"),
        edges.alias("needs"),
        F.when(is_call & (F.size(dep_ids) > 0), F.sort_array(dep_ids)).alias(
            "depends_on"
        ),
        F.to_json(payload).alias("payload"),
        F.when(is_call, F.coalesce(*checks, F.array(F.lit("unknown_tool")))).alias(
            "violations"
        ),
    )


def _shuffle_hash_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    return lookup_join(df, lookup.hint("shuffle_hash"), keys, "left", spread_by)


def _resolve_topological_order(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the new sort key (`place`) of each reordered node, and the nodes detected in cycles.

    A sort key is a turn plus a delay. Nodes start at their own turn, and each iteration moves those
    that do not yet sort after all their predecessors. Updates propagate only from the frontier of
    nodes that just moved, so edges already in order need no extra iteration, and iterations get
    progressively smaller. Each key records the path that produced it (`trail`); an update whose
    path already contains the target node flags a cycle and is not applied.
    """
    initial_key = F.expr("struct(turn_order, 0 AS delay, array(node) AS trail)")
    predecessor_key = F.expr(
        "struct(before_turn AS turn_order, 0 AS delay, array(before) AS trail)"
    )
    is_ordered = F.expr(
        "(pusher.turn_order, pusher.delay) < (place.turn_order, place.delay)"
    )
    updated_key = F.struct(
        "pusher.turn_order",
        (F.col("pusher.delay") + 1).alias("delay"),
        F.array_append("pusher.trail", F.col("node")).alias("trail"),
    )
    closes_cycle = F.array_contains("pusher.trail", F.col("node"))

    def merge_updates(df: DataFrame) -> DataFrame:
        max_aggs = (F.max(name).alias(name) for name in ("place", "cyclic"))
        return staged(df.groupBy("node").agg(*max_aggs))

    def relax_edges(active_edges: DataFrame) -> DataFrame:
        columns = {"place": F.when(~closes_cycle, updated_key), "cyclic": closes_cycle}
        return merge_updates(active_edges.filter(~is_ordered).withColumns(columns))

    state = updates = relax_edges(
        edges.withColumns({"pusher": predecessor_key, "place": initial_key})
    )
    while not (frontier := updates.filter(F.isnotnull("place"))).isEmpty():
        predecessors = frontier.selectExpr("node AS before", "place AS pusher")
        active_edges = lookup_join(
            edges, predecessors, ["before"], "inner", spread_by="node"
        )
        active_edges = active_edges.join(state.select("node", "place"), "node", "left")
        updates = relax_edges(
            active_edges.withColumn("place", F.coalesce("place", initial_key))
        )
        state = merge_updates(union_by_name([state, updates]))
    return state.filter(F.isnotnull("place")), state.filter("cyclic").select(
        "node", "cyclic"
    )


def _canonical_json() -> Column:
    is_call = F.col("role") == CALL
    payload = F.try_parse_json("payload")
    tool_message = F.struct(
        F.when(is_call, payload).alias("arguments"),
        F.when(~is_call, payload).alias("content"),
        "depends_on",
        F.col("call_id").alias("id"),
        F.coalesce("name", "partner_name").alias("name"),
        "role",
    )
    plain_message = F.struct(F.col("text").alias("content"), "role")
    options = {"ignoreNullFields": "true"}
    return F.when(F.isnotnull("node"), F.to_json(tool_message, options)).otherwise(
        F.to_json(plain_message, options)
    )


def _validation_problems() -> Column:
    is_call = F.col("role") == CALL
    is_result = F.col("role") == RESULT
    is_well_formed = F.isnotnull("node")
    checks = {
        "malformed": (is_call | is_result) & ~is_well_formed,
        "duplicate_id": is_well_formed & (F.col("tie") != F.col("first")),
        "unanswered": is_call & is_well_formed & F.isnull("paired"),
        "orphan_result": is_result & is_well_formed & F.isnull("paired"),
        "unknown_dependency": is_call & F.col("dangling"),
        "cycle": F.col("cyclic"),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return F.concat(
        problems, F.coalesce(F.when(is_well_formed, F.col("violations")), F.array())
    )
