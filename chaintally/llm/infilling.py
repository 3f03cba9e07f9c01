"""Fill-in-the-middle (FIM): move a random span of each text to its end (Bavarian et al. 2022).

Texts are split on token boundaries, where a token is a run of ASCII letters or any other single
character. The UDF only computes the split points. Sampling, reordering and the inverse transform
use built-in Spark functions, so text is sent to Python workers but never serialized back.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from chaintally.errors import InputError
from chaintally.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    prepare_text_batches,
)
from chaintally.llm.learned_ranks import MAX_ERROR, RankIndex

_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Sentinels:
    """Markers that precede the three segments. They must not overlap each other or themselves."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        markers = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(markers, 2))
        suffixes = tuple(
            marker[start:] for marker in markers for start in range(1, len(marker))
        )
        if is_nested or any(marker.startswith(suffixes) for marker in markers):
            raise InputError(
                f"the sentinels {markers} overlap, so a text could not be restored"
            )


def token_split_points(
    texts: list[bytes], draws: np.ndarray, max_error: int = MAX_ERROR
) -> np.ndarray:
    """Return each text's token count n and the offsets of the two boundaries ``draws % (n + 1)``.

    Offsets are in code points, in ascending order, and come from a learned index of all boundaries.
    """
    # One byte per code point, plus a trailing byte for the text's final boundary.
    letter_masks = [
        text.translate(_IS_LETTER, _CONTINUATION_BYTES) + b"\0" for text in texts
    ]
    lengths = np.fromiter(map(len, letter_masks), np.int64)
    is_letter = np.frombuffer(b"".join([b"\0", *letter_masks]), bool)
    boundaries = np.flatnonzero(~(is_letter[1:] & is_letter[:-1]))

    text_starts = np.cumsum(lengths) - lengths
    first_ranks = np.searchsorted(boundaries, text_starts)
    boundary_counts = np.diff(first_ranks, append=len(boundaries))
    index = RankIndex.fit(boundaries, boundary_counts, max_error)
    ranks = first_ranks[:, None] + np.sort(draws % boundary_counts[:, None])
    return np.column_stack(
        [boundary_counts - 1, index.select(ranks) - text_starts[:, None]]
    )


def _split_points_column(
    text: Column, first_draw: Column, second_draw: Column, max_error: int
) -> Column:
    @F.arrow_udf(ArrayType(LongType()))
    def find_split_points(
        texts: pa.Array, first: pa.Array, second: pa.Array
    ) -> pa.Array:
        draws = np.column_stack([first.to_numpy(), second.to_numpy()])
        splits = np.empty((len(texts), 3), np.int64)
        for chunk in iter_chunk_slices(texts):
            splits[chunk] = token_split_points(
                texts[chunk].to_pylist(), draws[chunk], max_error
            )
        return to_list_array(splits.ravel(), np.full(len(texts), 3))

    return find_split_points(text.cast("binary"), first_draw, second_draw)


def fill_in_middle(
    documents: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    *,
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
    max_error: int = MAX_ERROR,
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens, form, prefix_chars, middle_chars, output``.

    About ``percent`` of the texts are reordered. Of those, ``suffix_first_percent`` use ``form``
    spm (suffix, prefix, middle) and the others psm. The rest stay ``plain``, with null lengths.
    All random draws derive from the SHA-256 of ``seed`` and ``doc_id``, so reruns are
    deterministic and a new seed gives a new epoch. No shuffle is required.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Texts
    are never truncated, and invalid UTF-8 is treated as U+FFFD. Equal split points give an empty
    middle. A null id is hashed as an empty string, and duplicate rows get identical results.
    Other columns are ignored, and empty input gives empty output.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = F.array(
        *(F.conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    )
    input_df = prepare_text_batches(
        documents, F.struct(*keep).alias("kept"), draws.alias("draws")
    )

    text = F.col("text")
    draws = F.col("draws")
    splits = F.col("cuts")
    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    form = (
        F.when((text == "") | has_sentinel | (draws[2] % 100 >= percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_df = input_df.withColumn(
        "text", F.make_valid_utf8(text.cast("string"))
    ).select(
        "kept",
        text,
        form.alias("form"),
        _split_points_column(text, draws[0], draws[1], max_error).alias("cuts"),
    )

    start = splits[1]
    end = splits[2]
    is_split = F.col("form") != "plain"
    prefix = [F.lit(sentinels.prefix), F.left(text, start)]
    middle = [F.lit(sentinels.middle), F.substr(text, start + 1, end - start)]
    suffix = [F.lit(sentinels.suffix), F.substr(text, end + 1)]
    output = (
        F.when(F.col("form") == "psm", F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    return split_df.select(
        "kept.*",
        splits[0].alias("n_tokens"),
        "form",
        F.when(is_split, start).alias("prefix_chars"),
        F.when(is_split, end - start).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(
    output_col: str = "output",
    form_col: str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Reconstruct the original text from the output and form columns of :func:`fill_in_middle`."""

    def extract_segments(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column]:
        head = F.substring_index(output_col, sentinels.middle, 1)
        first = F.substr(
            F.substring_index(head, second_sentinel, 1), F.lit(len(first_sentinel) + 1)
        )
        return first, F.substring_index(head, second_sentinel, -1)

    def reassemble(prefix: Column, suffix: Column) -> Column:
        return F.concat(
            prefix, F.substring_index(output_col, sentinels.middle, -1), suffix
        )

    return (
        F.when(
            F.col(form_col) == "psm",
            reassemble(*extract_segments(sentinels.prefix, sentinels.suffix)),
        )
        .when(
            F.col(form_col) == "spm",
            reassemble(*extract_segments(sentinels.suffix, sentinels.prefix)[::-1]),
        )
        .otherwise(F.col(output_col))
    )
