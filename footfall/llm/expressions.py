"""SQL expression builders for the words of a single text. All run in subquadratic time in the text length."""

from __future__ import annotations

from footfall.functions.literals import Sql, literal

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(body: Sql, **values: Sql) -> Sql:
    """Evaluate each of ``values`` once and bind it to its name, in scope for later values and for ``body``.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so use this to avoid
    recomputation there.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def extract_words(text: Sql, pattern: str = WORD_PATTERN) -> Sql:
    """Extract all matches of ``pattern``. A null text returns an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def count_characters(text: Sql, char_class: str) -> Sql:
    """Count the characters in ``text`` that match the regex character class ``[char_class]``."""
    return f"length(regexp_replace(coalesce({text}, ''), {literal(f'[^{char_class}]+')}, ''))"


def sliding_reduce(values: Sql, width: int, function: str) -> Sql:
    """Reduce each sliding window of ``width`` values with a binary ``function``, such as ``least`` or ``xxhash64``.

    Each pass doubles the window, so the two halves combined in the last pass may overlap. An array shorter than
    ``width`` returns an empty array.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        pairwise_expr = f"transform(slice(run, {step + 1}, size(run)), (later, i) -> {function}(run[i], later))"
        values = let(pairwise_expr, run=values)
        current_width += step
    return values


def ngram_hashes(words: Sql, width: int) -> Sql:
    """Compute a 64-bit hash of each n-gram of ``width`` words."""
    return (
        sliding_reduce(words, width, "xxhash64")
        if width > 1
        else f"transform({words}, word -> xxhash64(word))"
    )


def prefix_scan(values: Sql, combine: str) -> Sql:
    """Return the n + 1 prefix aggregates of n integers, starting at zero. ``combine`` is a template like ``"{} + {}"``.

    Appending to an array copies it, so values are scanned in blocks of about sqrt(n) to avoid quadratic cost.
    """

    def scan(items: Sql, value: Sql) -> Sql:
        step = combine.format("element_at(so_far, -1)", value)
        return f"aggregate({items}, array(0), (so_far, item) -> concat(so_far, array({step})))"

    prefix_expr = combine.format("bases[i div width]", "blocks[i div width][i % width]")
    block_scan = scan("slice(items, i * width + 1, width)", "item")
    return let(
        f"transform(sequence(0, size(items)), i -> {prefix_expr})",
        items=values,
        width="int(sqrt(size(items))) + 1",
        blocks=f"transform(sequence(0, int(size(items) div width)), i -> {block_scan})",
        bases=scan("blocks", "element_at(item, -1)"),
    )


def count_below(sorted_array: Sql, value: Sql) -> Sql:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    strides = f"transform(sequence(int(log2(size({sorted_array}) + 1)), 0), power -> shiftleft(1, power))"
    step = (
        f"if(get({sorted_array}, below + stride - 1) < {value}, below + stride, below)"
    )
    return f"aggregate({strides}, 0, (below, stride) -> {step})"


def covered_length(spans: Sql) -> Sql:
    """Return the length of the union of ``spans``, an array of structs with ``start`` and exclusive ``stop``."""
    added_length = "greatest(0, span.stop - greatest(span.start, seen.reach))"
    step = f"struct(seen.total + {added_length} as total, greatest(seen.reach, span.stop) as reach)"
    return f"aggregate(sort_array({spans}), struct(0 as total, 0 as reach), (seen, span) -> {step}).total"
