"""SimHash fingerprints of sliding word windows, as plain SQL arithmetic.

A fingerprint bit is set if it is set in more than half of the window's word hashes. The 64 counts
are kept bit-sliced: plane ``p`` is a bigint that holds bit ``p`` of every count. Adding a word then
takes about five bitwise operations, all inside generated code, and windows of several sizes that
start at the same word share their counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedmill.functions.sql import comma_separated

# Words added per projection. More would make the expressions, which repeat their parts, too large.
_WORDS_PER_STEP = 4


def window_fingerprints(
    texts: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Replace the array ``hashes`` by a row per window: ``start``, ``size`` and ``fingerprint``.

    Windows of each size start at every ``stride``-th word, from 0, and lie wholly in the text.
    """
    sizes = sorted(sizes)
    carried = [name for name in texts.columns if name != "hashes"]
    last_start = f"greatest(size(hashes) - {sizes[0]}, 0)"
    windows = texts.selectExpr(
        "*", f"explode(sequence(0, {last_start}, {stride})) AS start"
    )

    planes: list[str] = []
    finished: dict[str, str] = {}
    counted = 0
    for size in sorted({*sizes, *range(_WORDS_PER_STEP, sizes[-1], _WORDS_PER_STEP)}):
        words = [
            f"coalesce(get(hashes, start + {place}), 0L)"
            for place in range(counted, size)
        ]
        needed = _add_to_bit_planes(planes, words)[: size.bit_length()]
        sums = {f"plane_{size}_{bit}": plane for bit, plane in enumerate(needed)}
        named = (f"{value} AS {name}" for name, value in (finished | sums).items())
        windows = windows.selectExpr(*carried, "hashes", "start", *named)
        planes, finished, counted = list(sums), {name: name for name in finished}, size
        if size in sizes:
            finished[f"fingerprint_{size}"] = _bits_above_threshold(planes, size // 2)

    fingerprints = f"posexplode(array({comma_separated(finished.values())})) AS (place, fingerprint)"
    size_at_place = f"array({comma_separated(map(str, sizes))})[place] AS size"
    return (
        windows.selectExpr(
            *carried, "start", "size(hashes) - start AS room", fingerprints
        )
        .selectExpr("*", size_at_place)
        .filter("size <= room")
        .select(*carried, "start", "size", "fingerprint")
    )


def _add_to_bit_planes(planes: Sequence[str], words: Sequence[str]) -> list[str]:
    """The planes after each word's bits are added to the counts, by carry-save adders."""
    sums: list[str] = []
    terms = [*planes[:1], *words]
    while terms:
        carries = []
        while len(terms) > 2:
            a, b, c, *terms = terms
            terms.append(f"(({a} ^ {b}) ^ {c})")
            carries.append(f"(({a} & {b}) | (({a} ^ {b}) & {c}))")
        if len(terms) == 2:
            a, b = terms
            terms = [f"({a} ^ {b})"]
            carries.append(f"({a} & {b})")
        sums.append(terms[0])
        terms = [*planes[len(sums) : len(sums) + 1], *carries]
    return sums


def _bits_above_threshold(planes: Sequence[str], limit: int) -> str:
    """A bigint with the bits set whose count is above ``limit``."""
    above = "0L"
    for bit, plane in enumerate(planes):
        above = f"({plane} {'&' if limit >> bit & 1 else '|'} {above})"
    return above
