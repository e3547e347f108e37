"""Format conversations for training with a chat template; a state machine validates role order.

Long conversations are split into parts and formatted in parallel. The roles in each part are first
reduced to a transition map from every possible entry state to its exit state. A hierarchical prefix
scan over these maps then gives each part's actual entry state. Only DataFrame expressions are used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    create_map,
    flatten,
    floor,
    isnull,
    lead,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring_index,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tillscope.errors import require_columns
from tillscope.functions.rows import evaluate_once
from tillscope.llm.documents import with_prefix_sums, sanitize_text
from tillscope.operators.joins import lookup_join
from tillscope.sources.scratch import materialize

# Sink state, entered when a role has no valid transition and never left.
REJECTED = "rejected"

# Number of consecutive transition maps composed into one at each level of the prefix scan.
_FAN_IN = 32
_PART_STATE_COLUMNS = {
    "part": "int",
    "n_parts": "int",
    "first_state": "string",
    "last_state": "string",
}


@dataclass(frozen=True)
class TurnFormat:
    """Control strings and loss mask settings for one role's turns."""

    prefix: str
    suffix: str
    loss_on_text: bool = False
    loss_on_suffix: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role turn formats and the state machine that defines valid role order.

    `transitions` maps each state to the next state for each allowed role; its first key is the
    initial state. A role without a format is rendered with the three `other_role` strings around
    its name and text. Text is escaped by inserting a backslash after every backslash and after the
    first character of every control string, so only the template can emit control strings.
    """

    begin: str
    roles: Mapping[str, TurnFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]

    def __post_init__(self) -> None:
        targets = chain(
            self.final_states, *[edges.values() for edges in self.transitions.values()]
        )
        if REJECTED in self.transitions or not set(targets) <= set(self.transitions):
            raise ValueError(
                f"Every state needs its transitions, and none may be named {REJECTED}"
            )
        prefixes = [self.other_role[0], *[fmt.prefix for fmt in self.roles.values()]]
        suffixes = {self.other_role[2], *[fmt.suffix for fmt in self.roles.values()]}
        if (
            len({self.begin, self.other_role[1], *prefixes} - suffixes)
            < len(prefixes) + 2
        ):
            raise ValueError(
                "Only suffixes may be shared; every other control string has one use"
            )
        for left, right in product(self.controls, repeat=2):
            overlaps = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if (
                len(left) < 2
                or "\\" in left
                or overlaps
                or (right in left and right != left)
            ):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} are ambiguous"
                )

    @property
    def controls(self) -> list[str]:
        """The template's distinct control strings, sorted."""
        delimiters = chain(*[(fmt.prefix, fmt.suffix) for fmt in self.roles.values()])
        return sorted({*delimiters, *self.other_role} | {self.begin} - {""})

    def escape(self, text: Column) -> Column:
        """Reversibly escape control strings and backslashes in `text`."""
        return regexp_replace(
            text, rf"(?s)(?=\\|{_regex_alternation(self.controls)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def advance(self, state: Column, roles: Column) -> Column:
        """Return the state reached from `state` after consuming an array of roles."""
        map_entries = [
            (lit([source, role]), lit(target))
            for source, edges in self.transitions.items()
            for role, target in edges.items()
        ]
        table = create_map(*chain(*map_entries))

        def step(current: Column, role: Column) -> Column:
            return coalesce(try_element_at(table, array(current, role)), lit(REJECTED))

        return aggregate(roles, state, step)

    def segments(self, turn: Column) -> Column:
        """Render a (`role`, `text`) turn as an array of (`text`, `loss`) segments."""
        role = turn["role"]
        text = self.escape(turn["text"])
        prefix, separator, suffix = map(lit, self.other_role)
        header = concat(prefix, self.escape(role), separator)
        role_cases = [
            when(
                role == name,
                array(
                    _segment(fmt.prefix),
                    _segment(text, fmt.loss_on_text),
                    _segment(fmt.suffix, fmt.loss_on_suffix),
                ),
            )
            for name, fmt in self.roles.items()
        ]
        return coalesce(
            *role_cases, array(_segment(header), _segment(text), _segment(suffix))
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (`role`, `text`) turns."""
        prefix, sep, suffix = self.other_role
        prefixes = _regex_alternation(
            [prefix, *[fmt.prefix for fmt in self.roles.values()]]
        )
        suffixes = _regex_alternation(
            [suffix, *[fmt.suffix for fmt in self.roles.values()]]
        )

        def parse_turn(rendered: Column) -> Column:
            def extract(left: str, right: str) -> Column:
                inner = substring_index(substring_index(rendered, right, 1), left, -1)
                return self.unescape(inner)

            def make_turn(role: Column, text: Column) -> Column:
                return struct(role.alias("role"), text.alias("text"))

            role_cases = [
                when(
                    rendered.startswith(fmt.prefix),
                    make_turn(lit(name), extract(fmt.prefix, fmt.suffix)),
                )
                for name, fmt in self.roles.items()
            ]
            return coalesce(
                *role_cases, make_turn(extract(prefix, sep), extract(sep, suffix))
            )

        turn_pattern = lit(f"(?s)(?:{prefixes}).*?(?:{suffixes})")
        return transform(regexp_extract_all(formatted, turn_pattern, 0), parse_turn)


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", loss_on_text=True),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Apply a chat template to (`conv_id`, `turn`, `role`, `text`) rows, ignoring other columns.

    Returns one row per conversation part of at most `turns_per_part` turns, with `conv_id`,
    zero-based `part`, `n_parts`, `n_turns`, `segments` (`text`, `loss`), their concatenation
    `formatted`, the `state` after the part, and the conversation-level flags `valid` (no role is
    out of order) and `complete` (ends in a final state). Invalid conversations are also formatted.

    A null text or role is treated as empty. Null IDs form one conversation. Null turn numbers sort
    last. Turns with the same number, including duplicate rows, are all kept and ordered by role,
    then text. `turns` is scanned more than once, so it should be stored or materialized. Texts are
    never truncated, and empty input returns no rows.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    span = floor(col("turn") / turns_per_part)
    # A struct join key is null-safe: it matches even when its fields are null.
    key = struct("conv_id", isnull("turn").alias("unnumbered"), span.alias("span"))
    text_cols = [sanitize_text("role").alias("role"), sanitize_text().alias("text")]
    keyed = _split_oversized_parts(
        turns.select(key.alias("key"), "turn", *text_cols), turns_per_part
    )

    initial = lit(next(iter(template.transitions)))
    parts = _parts(keyed, "role", "text").join(
        _chain(keyed, template, initial), "key", "left"
    )
    part = coalesce("part", lit(0))
    header = array(_segment(when(part == 0, template.begin).otherwise("")))
    body = flatten(transform("turns", lambda turn: template.segments(turn)))
    last_state = coalesce("last_state", "state")
    return parts.select(
        "key.conv_id",
        part.alias("part"),
        coalesce("n_parts", lit(1)).alias("n_parts"),
        size("turns").cast("long").alias("n_turns"),
        "last_state",
        evaluate_once(
            segments=concat(header, body),
            state=template.advance(coalesce("first_state", initial), col("turns.role")),
        ),
    ).select(
        "conv_id",
        "part",
        "n_parts",
        "n_turns",
        "segments",
        array_join("segments.text", "").alias("formatted"),
        "state",
        (last_state != REJECTED).alias("valid"),
        last_state.isin(*template.final_states).alias("complete"),
    )


def _split_oversized_parts(keyed: DataFrame, turns_per_part: int) -> DataFrame:
    """Split parts by exact row rank when duplicate or null turn numbers make them too large."""
    oversized = materialize(
        keyed.groupBy("key").count().filter(col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return keyed
    key_offsets = materialize(with_prefix_sums(oversized, ["key"], ["count"]))
    joined = lookup_join(keyed, key_offsets, ["key"], "left")
    # Use the input partition ID as a tie-breaker so that identical rows spread across partitions.
    rank_cols = {"origin": spark_partition_id(), "rows": lit(1)}
    ranked = with_prefix_sums(
        joined.filter("count IS NOT NULL").withColumns(rank_cols),
        [*keyed.columns, "origin"],
        ["rows"],
    )
    rank = col("rows_before") - col("count_before")
    key = col("key").withField("share", floor(rank / turns_per_part))
    all_turns = joined.filter("count IS NULL").unionByName(
        ranked, allowMissingColumns=True
    )
    return all_turns.withColumn("key", key).select(*keyed.columns)


def _parts(keyed: DataFrame, *fields: str) -> DataFrame:
    """Group by `key` and collect `fields` into a sorted `turns` array."""
    sorted_turns = sort_array(collect_list(struct("turn", *fields)))
    return keyed.repartition("key").groupBy("key").agg(sorted_turns.alias("turns"))


def _chain(keyed: DataFrame, template: ChatTemplate, initial: Column) -> DataFrame:
    """Compute `_PART_STATE_COLUMNS` for each `key` in a multi-part conversation."""
    conversation = struct("key.conv_id").alias("conversation")
    roles = keyed.select(conversation, "key", "turn", "role")
    sizes = roles.groupBy("conversation").agg(count_distinct("key").alias("n_parts"))
    sizes = materialize(sizes.filter("n_parts > 1"))
    max_parts = sizes.agg(F.max("n_parts")).first()[0]
    state_cols = [col(name).cast(dtype) for name, dtype in _PART_STATE_COLUMNS.items()]
    if max_parts is None:
        null_cols = dict.fromkeys(_PART_STATE_COLUMNS, lit(None))
        return keyed.limit(0).withColumns(null_cols).select("key", *state_cols)

    sizes = materialize(with_prefix_sums(sizes, ["conversation"], ["n_parts"]))
    states = lit([*template.transitions, REJECTED])
    exits = transform(states, lambda state: template.advance(state, col("turns.role")))
    transitions = _parts(lookup_join(roles, sizes, ["conversation"]), "role").select(
        conversation,
        "key",
        map_from_arrays(states, exits).alias("exits"),
        lit(1).alias("rows"),
    )
    ranked = lookup_join(
        with_prefix_sums(transitions, ["key"], ["rows"]), sizes, ["conversation"]
    )
    numbered = ranked.withColumn("part", col("rows_before") - col("n_parts_before"))
    part_states = materialize(_with_first_state(numbered, initial, max_parts))
    last_states = part_states.filter("part = n_parts - 1").select(
        "conversation", col("exits")[col("first_state")].alias("last_state")
    )
    return lookup_join(part_states, last_states, ["conversation"]).select(
        "key", *state_cols
    )


def _with_first_state(parts: DataFrame, initial: Column, max_parts: int) -> DataFrame:
    """Add each part's entry state as `first_state`, given at most `max_parts` per conversation.

    `exits` maps a part's entry state to its exit state. Consecutive parts are grouped into blocks,
    which become the parts of the next level, so no row or window holds more than `_FAN_IN` parts.
    """
    window = Window.partitionBy("conversation", "block").orderBy("part")
    preceding = collect_list("exits").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_states = transform_values(
        "exits",
        lambda start, _: aggregate("earlier", start, lambda state, exits: exits[state]),
    )
    block_parts = (
        parts.withColumn("block", floor(col("part") / _FAN_IN))
        .withColumns(
            {"earlier": preceding, "ends_block": lead("part").over(window).isNull()}
        )
        .withColumn("entries", entry_states)
        .drop("earlier")
    )
    if max_parts <= _FAN_IN:
        return block_parts.select(
            *parts.columns, col("entries")[initial].alias("first_state")
        )

    block_parts = materialize(block_parts)
    blocks = block_parts.filter("ends_block").select(
        "conversation",
        col("block").alias("part"),
        transform_values("entries", lambda _, state: col("exits")[state]).alias(
            "exits"
        ),
    )
    block_states = _with_first_state(
        blocks, initial, math.ceil(max_parts / _FAN_IN)
    ).select(
        "conversation", col("part").alias("block"), col("first_state").alias("start")
    )
    return block_parts.join(block_states, ["conversation", "block"]).select(
        *parts.columns, col("entries")[col("start")].alias("first_state")
    )


def _segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(rf"\Q{string}\E" for string in strings)
