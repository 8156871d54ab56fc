"""Join a large table to a smaller one, using a broadcast join if it fits the size limit and a shuffle otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import Store, materialize

BROADCAST_ROWS_CONF = "spark.footfall.broadcastRows"
HOT_KEY_ROWS_CONF = "spark.footfall.hotKeyRows"
_CONF_DEFAULTS = {BROADCAST_ROWS_CONF: 2_000_000, HOT_KEY_ROWS_CONF: 1_000_000}

# The broadcast limit assumes that rows average at most this many bytes of variable-length data.
NARROW_ROW_BYTES = 32
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Number of 64-bit cells in the fixed-size Bloom filter. A key's hash selects one cell and three bits within it.
_BLOOM_CELLS = 2**21


def estimate_row_equivalents(df: DataFrame) -> int:
    """Estimate the size of ``df`` in narrow rows: its row count, or more if string, binary or nested values are large."""
    string_columns = [
        df[field.name].cast("string")
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    row_count, *byte_sizes = df.select(
        F.count("*"), *(F.sum(F.octet_length(column)) for column in string_columns)
    ).first()
    return max(row_count, sum(filter(None, byte_sizes)) // NARROW_ROW_BYTES)


def fits_broadcast(lookup: DataFrame, max_rows: int) -> bool:
    """Check whether ``max_rows`` (see :func:`estimate_row_equivalents`) is within ``spark.footfall.broadcastRows``."""
    return max_rows <= _get_int_conf(lookup, BROADCAST_ROWS_CONF)


def hint_lookup_join(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Add a join strategy hint to a lookup table that will be joined to a much larger table.

    ``max_rows`` is an upper bound on its size, as measured by :func:`estimate_row_equivalents`. The hint is
    broadcast up to ``spark.footfall.broadcastRows`` and sort-merge above that. Spark's own estimates ignore
    the row growth from exploding arrays, so it could otherwise broadcast the wrong side. The large side
    should be aggregated so that the number of rows per key is bounded; for a raw feed use a :class:`KeySet`.
    """
    return (
        F.broadcast(lookup)
        if fits_broadcast(lookup, max_rows)
        else lookup.hint("merge")
    )


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return ``spark.footfall.hotKeyRows``, the row count above which a key is split across tasks."""
    return _get_int_conf(df, HOT_KEY_ROWS_CONF)


def hint_hot_keys_join(hot_keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of hot keys if it is small, since a shuffle join on those keys would be skewed."""
    return (
        F.broadcast(hot_keys)
        if estimate_row_equivalents(hot_keys) <= _CONF_DEFAULTS[BROADCAST_ROWS_CONF]
        else hot_keys
    )


class KeySet:
    """A single-column set of keys used to filter raw feeds.

    ``max_rows`` is an upper bound on its size, as measured by :func:`estimate_row_equivalents`.
    """

    def __init__(self, keys: DataFrame, max_rows: int):
        (self._key,) = keys.columns
        self._is_small = fits_broadcast(keys, max_rows)
        self._keys = keys
        if not self._is_small:
            self._keys = materialize(keys.distinct())
            self._bloom = materialize(
                aggregate_by(self._hashed(self._keys), ["_cell"], _bits="bit_or(_mask)")
            )

    def parsed_once(self, feed: DataFrame, store: Store) -> DataFrame:
        """Pre-filter and store an expensive feed if the set is large, since :meth:`filter` then scans it twice."""
        return feed if self._is_small else store(self._sieve(feed))

    def fitted_to(self, parsed: DataFrame, store: Store) -> KeySet:
        """Return an equivalent key set optimized for the output of :meth:`parsed_once`, and valid only for those rows.

        For a large set, those rows have already passed the Bloom filter, so nearly all their keys are members.
        The few false positives are identified here and later removed with a broadcast anti join, which shuffles
        keys rather than full rows. :meth:`filter` only shuffles the rows if the false positives also exceed
        the broadcast limit.
        """
        if self._is_small:
            return self
        candidate_keys = (
            parsed.select(self._key).where(f"{self._key} is not null").distinct()
        )
        # Avoid an anti join: Spark would push it below the aggregation and shuffle the key of every row.
        flagged_keys = candidate_keys.join(
            with_columns(self._keys, _in_set="true").hint("merge"), self._key, "left"
        )
        false_positives = store(flagged_keys.where("_in_set is null").select(self._key))
        size = estimate_row_equivalents(false_positives)
        return (
            _ComplementKeySet(false_positives, size)
            if fits_broadcast(false_positives, size)
            else self
        )

    def filter(self, feed: DataFrame) -> DataFrame:
        """Return the rows of ``feed`` whose key is in the set.

        A set too large to broadcast requires a shuffle. A Bloom filter drops most non-matching rows first,
        but a single hot key could still send much of the feed to one task. Keys with more than
        ``spark.footfall.hotKeyRows`` rows are therefore salted into buckets of that size. Adaptive query
        execution cannot be relied on here: it does not split a skewed join whose partitioning would be
        reused by a later aggregation on the same key.
        """
        key = self._key
        if self._is_small:
            return feed.join(F.broadcast(self._keys), key, "left_semi")
        feed = self._sieve(feed)
        bucket_counts = aggregate_by(
            feed, [key], _pieces=f"ceil(count(*) / {get_hot_key_threshold(feed)})"
        )
        hot_keys = hint_hot_keys_join(materialize(bucket_counts.where("_pieces > 1")))
        # The salt does not depend on row order, so a retried task sends each row to the same partition.
        salt = (
            "if(_pieces is null, 0, pmod(xxhash64(spark_partition_id(), *), _pieces))"
        )
        all_salts = "explode(sequence(0, coalesce(_pieces, 1) - 1)) as _piece"
        return (
            with_columns(feed.join(hot_keys, key, "left"), _piece=salt)
            .join(
                self._keys.join(hot_keys, key, "left")
                .selectExpr(key, all_salts)
                .hint("merge"),
                [key, "_piece"],
                "left_semi",
            )
            .drop("_piece", "_pieces")
        )

    def _sieve(self, feed: DataFrame) -> DataFrame:
        """Apply the Bloom filter, keeping every row whose key is in the set plus a few false positives."""
        probed = self._hashed(feed).join(F.broadcast(self._bloom), "_cell")
        return probed.where("(_bits & _mask) = _mask").drop("_cell", "_mask", "_bits")

    def _hashed(self, df: DataFrame) -> DataFrame:
        # Cast to string so that a key hashes identically across integer types.
        key_hash = f"xxhash64(string({self._key}))"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return with_columns(
            df, _cell=f"pmod(shiftright({key_hash}, 18), {_BLOOM_CELLS})", _mask=mask
        )


class _ComplementKeySet(KeySet):
    """Matches every non-null key except the given ones, which must be few enough to broadcast."""

    def filter(self, feed: DataFrame) -> DataFrame:
        return feed.where(f"{self._key} is not null").join(
            F.broadcast(self._keys), self._key, "left_anti"
        )


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_CONF_DEFAULTS[name])))
