"""Deduplicate cumulative chat log snapshots and render them as training text, using only built-in Spark SQL.

A service that logs the full history with every request produces many snapshots of one conversation, each a prefix
of the next. Every turn gets a rolling prefix hash. A conversation whose final hash matches a non-final hash of
another conversation is such a snapshot and is removed with an anti-join, which avoids pairwise comparisons.

Window functions run within blocks of messages and then over per-block aggregates, so a very large conversation is
still spread across many tasks, even if all its messages share a turn number. Deduplication uses only hashes. Text is
shuffled only for rendering: once, or twice for conversations with multiple blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pledgelens.functions.sql import (
    with_columns,
    is_one_of,
    literal,
    project,
    named_struct,
    summarise,
)
from pledgelens.operators.reshape import union_by_name
from pledgelens.sources.scratch import spooled

BLOCK_TURNS = 1024
UNKNOWN_ROLE = "unknown"

# Two independent 64-bit hashes form a 128-bit hash, making collisions negligible across billions of conversations.
_CONTENT_HASH_COLUMNS = ("content_high", "content_low")
_PREFIX_HASH_COLUMNS = ("prefix_high", "prefix_low")
_MESSAGE_KEY = ["conv_id", "turn", *_CONTENT_HASH_COLUMNS]
_BLOCK_KEY = ["conv_id", "block"]
_PRECEDING_BLOCKS_WINDOW = "PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``separator``."""

    before_role: str
    after_role: str
    end_of_turn: str
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Render the conversations (rows of ``conv_id``, ``turn``, ``role``, ``text``) that are not a prefix of another.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``. The spans (zero-based code point
    offsets, ``start`` inclusive and ``end`` exclusive) cover the text and end-of-turn marker of the trained roles. To
    limit row size, conversations longer than ``block_turns`` turns are split across rows; all others are part 0.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. Among duplicates, the
    smallest id is kept. Null text is treated as empty and a null role as ``unknown``. Duplicate rows count once.
    Distinct messages with the same turn number are all kept, ordered by hash, and null turn numbers sort last.
    Rows with a null ``conv_id`` are dropped. Empty input returns no rows, and extra columns are ignored.
    """
    messages = _assign_blocks(_prepare_messages(turns), block_turns)
    prefixes = spooled(
        _with_prefix_hashes(messages.select(*_MESSAGE_KEY, "block").distinct())
    )
    retained_blocks = summarise(
        prefixes.join(
            spooled(_find_maximal_conversations(prefixes)), "conv_id", "left_semi"
        ),
        _BLOCK_KEY,
        earlier="min(position) - 1",
        is_whole=f"min(position) = 1 AND bool_or(is_last) AND count(*) <= {block_turns}",
    )
    blocks = _render_blocks(messages, template).join(
        spooled(retained_blocks), _BLOCK_KEY
    )
    return _render_parts(_split_into_parts(blocks, block_turns), template)


def _prepare_messages(turns: DataFrame) -> DataFrame:
    messages = project(
        turns.filter("conv_id IS NOT NULL"),
        "conv_id",
        turn=f"coalesce(bigint(turn), {2**63 - 1})",
        role=f"coalesce(role, {literal(UNKNOWN_ROLE)})",
        text="coalesce(text, '')",
    )
    return with_columns(
        messages,
        **{col: f"xxhash64('{col}', role, text)" for col in _CONTENT_HASH_COLUMNS},
    )


def _assign_blocks(messages: DataFrame, block_turns: int) -> DataFrame:
    """Add an order-preserving ``block`` key, with at most roughly ``block_turns`` distinct messages per block.

    Messages are bucketed by turn number range. Buckets skewed by duplicate turn numbers are split further by turn
    and by the leading bits of the tie-breaking hash.
    """
    bucket = f"turn div {block_turns}"
    bucket_key = ["conv_id", "stretch"]
    splits = summarise(
        with_columns(messages, stretch=bucket),
        bucket_key,
        bits=f"int(ceil(log2(count(*) / {block_turns})))",
    )
    bucketed = with_columns(messages, stretch=bucket).join(
        spooled(splits.filter("bits > 0")), bucket_key, "left"
    )
    block = named_struct(
        stretch="stretch",
        turn="if(bits IS NULL, 0, turn)",
        ties="coalesce(shiftright(content_high, 64 - bits), 0)",
    )
    return project(bucketed, *messages.columns, block=block)


def _with_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Compute each message's one-based ``position``, ``is_last`` flag and rolling prefix hash.

    The prefix hash is a cumulative XOR of the hashes of each message's content and position.
    """
    messages = messages.repartition(*_BLOCK_KEY)
    counts = project(
        summarise(messages, _BLOCK_KEY, size="count(*)"),
        *_BLOCK_KEY,
        earlier=f"coalesce(sum(size) OVER ({_PRECEDING_BLOCKS_WINDOW}), 0)",
        total="sum(size) OVER (PARTITION BY conv_id)",
    )
    block_window = (
        f"PARTITION BY conv_id, block ORDER BY turn, {', '.join(_CONTENT_HASH_COLUMNS)}"
    )
    numbered = with_columns(
        messages.join(counts, _BLOCK_KEY),
        position=f"earlier + row_number() OVER ({block_window})",
    )
    xor_exprs = {
        prefix: f"bit_xor(xxhash64({content}, position))"
        for prefix, content in zip(_PREFIX_HASH_COLUMNS, _CONTENT_HASH_COLUMNS)
    }
    preceding_hashes = project(
        summarise(numbered, _BLOCK_KEY, **xor_exprs),
        *_BLOCK_KEY,
        **{
            f"earlier_{col}": f"coalesce(bit_xor({col}) OVER ({_PRECEDING_BLOCKS_WINDOW}), 0)"
            for col in _PREFIX_HASH_COLUMNS
        },
    )
    return project(
        numbered.join(preceding_hashes, _BLOCK_KEY),
        *_BLOCK_KEY,
        "position",
        is_last="position = total",
        **{
            col: f"earlier_{col} ^ {xor_exprs[col]} OVER ({block_window})"
            for col in _PREFIX_HASH_COLUMNS
        },
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest id of each distinct conversation that is not a proper prefix of another.

    Both sides of the anti-join are deduplicated by hash first, so common prefixes or conversations do not cause skew.
    """
    conversation_hashes = summarise(
        prefixes.filter("is_last"), _PREFIX_HASH_COLUMNS, conv_id="min(conv_id)"
    )
    proper_prefixes = (
        prefixes.filter("NOT is_last").select(*_PREFIX_HASH_COLUMNS).distinct()
    )
    return conversation_hashes.join(
        proper_prefixes, list(_PREFIX_HASH_COLUMNS), "left_anti"
    ).select("conv_id")


def _render_blocks(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect each block's sorted ``turns`` with their rendered text (``piece``) and span length (``trained``)."""
    header_args = (
        f"{literal(template.before_role)}, role, {literal(template.after_role)}"
    )
    rendered_turns = with_columns(
        messages,
        piece=f"concat({header_args}, text, {literal(template.end_of_turn + template.separator)})",
        trained=f"if({is_one_of('role', template.trained_roles)}, length(text) + {len(template.end_of_turn)}, NULL)",
    )
    turn_struct = f"struct(turn, {', '.join(_CONTENT_HASH_COLUMNS)}, piece, trained)"
    return summarise(
        rendered_turns, _BLOCK_KEY, turns=f"sort_array(collect_set({turn_struct}))"
    )


def _split_into_parts(blocks: DataFrame, turns_per_part: int) -> DataFrame:
    """Regroup turns into parts of at most ``turns_per_part``. Whole-conversation blocks pass through as part 0."""
    exploded = blocks.filter("NOT is_whole").selectExpr(
        "conv_id", "earlier", "posexplode(turns) AS (place, written)"
    )
    exploded = with_columns(
        exploded, part=f"int((earlier + place) div {turns_per_part})"
    )
    regrouped = summarise(
        exploded, ["conv_id", "part"], turns="sort_array(collect_list(written))"
    )
    return union_by_name(
        [project(blocks.filter("is_whole"), "conv_id", "turns", part="0"), regrouped]
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    end_offsets = f"""slice(aggregate(turns.piece, array({-len(template.separator)}),
        (ends, piece) -> array_append(ends, element_at(ends, -1) + length(piece))), 2, size(turns))"""
    spans = f"zip_with(turns.trained, {end_offsets}, (size, stop) -> named_struct('start', stop - size, 'end', stop))"
    return project(
        parts,
        "conv_id",
        "part",
        n_turns="size(turns)",
        text="concat_ws('', turns.piece)",
        trained_spans=f"filter({spans}, span -> span.start IS NOT NULL)",
    )
