"""Bringing chat records of many layouts into one list of turns. Uses built-in functions only.

A record's fingerprint is a hash of its nested field paths. It selects the layout whose mapping is then applied,
so one table may mix records of all layouts, and a new layout is a declaration rather than code.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sha1,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

TURNS_PER_RECORD = 1024


@dataclass(frozen=True)
class TurnSpec:
    """One turn of a fixed ``role``, whose text is that of the fields at ``paths``, joined by blank lines.

    A path leads through objects by dots. One that ends in ``?`` may be missing from a record, and a turn with
    only such paths is left out when it has no text.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = (
            try_variant_get(record, f"$.{path.removesuffix('?')}", "string")
            for path in self.paths
        )
        text = concat_ws("\n\n", *(nullif(text, lit("")) for text in texts))
        is_required = any(not path.endswith("?") for path in self.paths)
        return F.filter(
            array(_turn_struct(lit(self.role), text)),
            lambda turn: (turn["text"] != "") | is_required,
        )


@dataclass(frozen=True)
class MessagesSpec:
    """A turn for each object in the array at ``path``, from its fields ``role`` and ``text``.

    ``roles`` renames speakers. Text that is itself a list of parts is the ``text`` of those parts.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: Column) -> Column:
        def convert(message: Column) -> Column:
            role = try_variant_get(message, f"$.{self.role}", "string")
            renamed = (
                try_element_at(_literal_map(self.roles), role) if self.roles else role
            )
            parts = try_variant_get(
                message, f"$.{self.text}", "array<struct<text: string>>"
            )
            text = coalesce(
                array_join(parts["text"], ""),
                try_variant_get(message, f"$.{self.text}", "string"),
            )
            return _turn_struct(coalesce(renamed, role), text)

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), convert
        )


Layouts = Mapping[str, Sequence[TurnSpec | MessagesSpec]]

_SYSTEM_TURN = TurnSpec("system", ("system?",))

# The field names that public chat and instruction datasets commonly use.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_TURN, MessagesSpec("messages", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        MessagesSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM_TURN,
        TurnSpec("user", ("instruction", "input?")),
        TurnSpec("assistant", ("output",)),
    ),
    "instruction_response": (
        _SYSTEM_TURN,
        TurnSpec("user", ("instruction", "context?")),
        TurnSpec("assistant", ("response",)),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        TurnSpec("user", ("prompt",)),
        TurnSpec("assistant", ("completion",)),
    ),
    "prompt_messages": (
        MessagesSpec("prompt", "role", "content"),
        MessagesSpec("completion", "role", "content"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        TurnSpec("user", ("question",)),
        TurnSpec("assistant", ("answer",)),
    ),
}


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add each record's ``fingerprint``, the name of its ``layout``, and its ``turns`` as ``role`` and ``text``.

    ``column`` holds JSON text, a variant or a struct. Only paths that some layout names go into the fingerprint, so
    further fields do no harm. A null field counts as missing, except in a message, where it counts as empty. A record
    that is null, malformed or of no known layout keeps its row, with a null layout and null turns. Columns that
    have the name of an added one are replaced.
    """
    kind = records.select(column).schema[0].dataType.typeName()
    convert = {"string": try_parse_json, "variant": col}.get(kind, to_variant_object)
    known = sorted(
        {
            path.removesuffix("?")
            for rules in layouts.values()
            for rule in rules
            for path in rule.paths
        }
    )
    depth = max(path.count(".") for path in known) + 1

    # Until the last step, ``turns`` holds the parsed record.
    record = col("turns")
    paths = array_intersect(lit(known), _leaf_field_paths(record, lit(""), depth))
    mappings = (
        when(col("layout") == name, concat(*(rule.turns(record) for rule in rules)))
        for name, rules in layouts.items()
    )
    return (
        records.withColumn("turns", convert(column))
        .withColumn("fingerprint", sha1(array_join(paths, " ")))
        .withColumn(
            "layout",
            try_element_at(_literal_map(layout_fingerprints(layouts)), "fingerprint"),
        )
        .withColumn("turns", coalesce(*mappings))
    )


def layout_fingerprints(layouts: Layouts) -> dict[str, str]:
    """The layout of each fingerprint. A layout has one for every choice of its optional paths."""
    owners = {}
    for name, rules in layouts.items():
        paths = {path for rule in rules for path in rule.paths}
        optional = {path for path in paths if path.endswith("?")}
        for chosen in chain.from_iterable(
            combinations(optional, count) for count in range(len(optional) + 1)
        ):
            present = sorted(
                {*(paths - optional), *(path.removesuffix("?") for path in chosen)}
            )
            owner = owners.setdefault(
                hashlib.sha1(" ".join(present).encode()).hexdigest(), name
            )
            if owner != name:
                raise ValueError(
                    f"the layouts {owner} and {name} both fit the fields {', '.join(present)}"
                )
    return owners


def group_turns_into_records(
    rows: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Gather rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``record`` per ``conv_id`` and ``part``.

    A part spans ``turns_per_record`` turn numbers, so an endless conversation is spread over many tasks. Rows
    without a turn number form a last part, which is null. Ties are ordered by role and text, repeated rows stay,
    null roles and texts count as empty, and all rows without an id form one conversation.
    """
    part = floor(col("turn") / turns_per_record).alias("part")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    message = struct("turn", role.alias("role"), text.alias("content"))
    messages = sort_array(collect_list(message)).alias("messages")
    return rows.groupBy("conv_id", part).agg(struct(messages).alias("record"))


def _leaf_field_paths(
    value: Column, prefix: Column, depth: int, in_array: bool = False
) -> Column:
    """The paths of the fields of an object that hold plain values, as ``a.b`` or, through an array, ``a[].b``."""
    nothing = array().cast("array<string>")

    def below(entry: Column) -> Column:
        path = concat(prefix, entry["key"])
        inner = entry["value"]
        plain = (
            array(path)
            if in_array
            else when(is_variant_null(inner), nothing).otherwise(array(path))
        )
        if depth == 1:
            return plain
        items = transform(
            inner.try_cast("array<variant>"),
            lambda item: coalesce(
                _leaf_field_paths(item, concat(path, lit("[].")), depth - 1, True),
                nothing,
            ),
        )
        return coalesce(
            flatten(items),
            _leaf_field_paths(inner, concat(path, lit(".")), depth - 1),
            plain,
        )

    return flatten(
        transform(map_entries(value.try_cast("map<string, variant>")), below)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _literal_map(pairs: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(pairs)), lit(list(pairs.values())))
