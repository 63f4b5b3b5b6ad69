"""Audit how the sources of a language differ in their use of frequent terms.

A term is a run of letters: ASCII letters, lower-cased, and all characters beyond ASCII.
A language keeps the terms that occur in enough of its documents. They are found by
refining prefixes: first the documents that hold each two-byte prefix are counted, then
those that hold each longer prefix of the ones still frequent enough, until complete
terms remain. A prefix occurs in at least as many documents as any term that begins with
it, so no frequent term is lost, and the many rare ones are never shuffled. Prefixes that
go on are remembered in a bitmap of fixed size; two that share a bit only let a few more
candidates through, since complete terms are counted exactly.

With ``c`` occurrences of a kept term in a group, ``N`` of all kept terms there and ``V``
kept terms in the language, the term's smoothed share is
``1 + floor(10^9 * (c + 5) / (N + 5 * V))``, in whole numbers throughout.

- ``pair`` rows compare two sources of a language: the summed difference of their shares.
- ``term`` rows list the terms that a source uses more than its whole language does.

Defined results: null texts, languages and sources count as empty ones; a language
without kept terms has pairs of difference 0 and no terms; equal values are ranked by
name; repeated rows count as separate documents; an empty table gives an empty result.
There is a row for each two sources of a language, so sources are meant to be sites or
collections, thousands at most, rather than single pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.groups import spread
from blotter.llm.storage import written
from blotter.llm.words import mix, range_hashes, slices, text_bytes
from blotter.operators.grouping import top_n_per_group

#: Documents of a language that a kept term occurs in, at least.
MIN_DOCUMENTS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Lengths in bytes of the prefixes that are refined before complete terms.
PREFIX_LENGTHS = (2, 4, 8)
#: Bits that remember which prefixes go on: 8 MB.
PREFIX_BITS = 1 << 26
#: Shares compared at a time: terms times sources.
BLOCK_CELLS = 1 << 17
#: Bytes of text that are counted together.
TEXT_SLICE = 3 << 18
_SALT = np.uint64(0x9E3779B97F4A7C15)

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def find_terms(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte range of every term of the texts that begin at ``at``, and its text's number."""
    inside = np.concatenate([[False], _IN_TERM[data], [False]])
    begin = np.flatnonzero(inside[1:] & ~inside[:-1])
    end = np.flatnonzero(inside[:-1] & ~inside[1:])
    # A term that runs on into the next text is cut where that text begins.
    cuts = at[1:][(np.diff(at) > 0) & (at[1:] < len(data))]
    cuts = cuts[_IN_TERM[data[cuts]] & _IN_TERM[data[cuts - 1]]]
    if len(cuts):
        begin, end = np.sort(np.append(begin, cuts)), np.sort(np.append(end, cuts))
    return begin, end, np.searchsorted(at, begin, side="right") - 1


def _lowered(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as lower-case strings."""
    at, _ = spread(begin, end)
    ends = np.zeros(len(begin) + 1, np.int32)
    np.cumsum(end - begin, out=ends[1:])
    return pa.Array.from_buffers(
        pa.string(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[at]])]
    )


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number and value of each row's label."""
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


class _Terms:
    """The terms of a slice of documents whose shorter prefix is still frequent enough."""

    def __init__(self, batch: pa.RecordBatch, length: int | None, bits: np.ndarray | None):
        self.data, at = text_bytes(batch["text"])
        self.begin, self.end, self.owner = find_terms(self.data, at)
        lang, langs = _codes(batch["lang"])
        salts = np.array([zlib.crc32(name.encode()) for name in langs.to_pylist()], np.uint64)
        self.lang = (salts * _SALT)[lang]
        if length is not None:
            key = self.prefixes(length) & np.uint64(PREFIX_BITS - 1)
            on = bits[key >> np.uint64(3)] >> (key & np.uint64(7)).astype(np.uint8) & 1 == 1
            self.begin, self.end, self.owner = self.begin[on], self.end[on], self.owner[on]

    def prefixes(self, length: int) -> np.ndarray:
        """A number for each term's first bytes and its text's language."""
        stop = np.minimum(self.end, self.begin + length)
        hashes = range_hashes(self.data, self.begin, stop, fold_case=True)
        return mix(hashes + self.lang[self.owner])


def _once_per_text(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where each text has each of its keys for the first time."""
    return np.unique(mix(keys + owner.astype(np.uint64) * _SALT), return_index=True)[1]


def _count_prefixes(length: int, shorter: int | None, bits) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_SLICE):
            terms = _Terms(batch, shorter, bits.value if bits else None)
            keys = terms.prefixes(length)
            found, documents = np.unique(
                keys[_once_per_text(keys, terms.owner)], return_counts=True
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(documents)], names=["prefix", "documents"]
            )

    return count


def _count_terms(shorter: int, bits) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_SLICE):
            terms = _Terms(batch, shorter, bits.value)
            lang, langs = _codes(batch["lang"])
            source, sources = _codes(batch["source"])
            group = lang.astype(np.int64) * max(len(sources), 1) + source
            word = range_hashes(terms.data, terms.begin, terms.end, fold_case=True)
            keys = mix(word + group[terms.owner].astype(np.uint64) * _SALT)
            _, first, back, occurrences = np.unique(
                keys, return_index=True, return_inverse=True, return_counts=True
            )
            documents = np.bincount(
                back[_once_per_text(keys, terms.owner)], minlength=len(first)
            )
            owner = terms.owner[first]
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(pa.array(lang[owner])),
                    sources.take(pa.array(source[owner])),
                    _lowered(terms.data, terms.begin[first], terms.end[first]),
                    pa.array(documents),
                    pa.array(occurrences),
                ],
                names=["lang", "source", "term", "documents", "occurrences"],
            )

    return count


def _bitmap(prefixes: DataFrame) -> np.ndarray:
    """The bits of the given prefixes; the driver gets at most ``PREFIX_BITS`` bits."""
    bit = F.col("prefix").bitwiseAND(F.lit(PREFIX_BITS - 1))
    words = (
        prefixes.select(F.shiftright(bit, 5).alias("word"), (bit % 32).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(PREFIX_BITS // 32, "<u4")
    bits[words["word"]] = words["bits"]
    return bits.view(np.uint8)


def frequent_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Occurrences of every language's frequent terms by source.

    ``documents`` has ``lang``, ``source`` and ``text`` without null labels. Returns
    ``lang``, ``source``, ``term``, ``occurrences`` there and ``lang_occurrences``.
    """
    context = documents.sparkSession.sparkContext
    bits, shorter = None, None
    for length in PREFIX_LENGTHS:
        counted = documents.select("lang", "text").mapInArrow(
            _count_prefixes(length, shorter, bits), "prefix long, documents long"
        )
        enough = counted.groupBy("prefix").agg(F.sum("documents").alias("documents"))
        bits = context.broadcast(_bitmap(enough.where(F.col("documents") >= min_documents)))
        shorter = length
    counts = (
        documents.select("lang", "source", "text")
        .mapInArrow(
            _count_terms(shorter, bits),
            "lang string, source string, term string, documents long, occurrences long",
        )
        .groupBy("lang", "source", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    )
    everywhere = Window.partitionBy("lang", "term")
    return (
        counts.select(
            *("lang", "source", "term", "occurrences"),
            F.sum("occurrences").over(everywhere).alias("lang_occurrences"),
            F.sum("documents").over(everywhere).alias("lang_documents"),
        )
        .where(F.col("lang_documents") >= min_documents)
        .drop("lang_documents")
    )


def smoothed_share(count: str | Column, total: str, terms: str) -> Column:
    """Billionths of a group's term occurrences, with 5 more for every kept term."""
    count = F.col(count) if isinstance(count, str) else count
    part = (count + 5).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    whole = F.nullif((F.col(total) + 5 * F.col(terms)).cast("decimal(20,0)"), F.lit(0))
    # What is left after the remainder is gone divides without a fraction.
    return ((part - F.pmod(part, whole)) / whole).cast("long") + 1


def _compare_sources(table: pa.Table) -> pa.Table:
    """Summed differences of the shares of each two sources in one block of terms."""
    table = table.combine_chunks()
    is_base = table["term"].is_null().to_numpy()
    source, sources = _codes(table["source"].combine_chunks())
    share = table["share"].to_numpy()
    term, terms = _codes(table["term"].combine_chunks())
    base = np.zeros(len(sources), np.int64)
    base[source[is_base]] = share[is_base]
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[source[~is_base], term[~is_base].astype(np.int64)] = share[~is_base]
    values = np.stack([np.abs(shares - row).sum(axis=1) for row in shares])
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table(
        {
            "lang": pa.repeat(table["lang"][0], len(one)),
            "source": sources.take(pa.array(one)),
            "item": sources.take(pa.array(other)),
            "value": pa.array(values[one, other]),
        }
    )


def source_divergence(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Compare the sources of every language; see the module's description.

    Returns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other
    source or the term), ``value`` and ``rank``.
    """
    labels = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    documents = documents.select(*labels, "text")
    terms = written(frequent_terms(documents, min_documents), "terms")
    totals = terms.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    languages = terms.groupBy("lang").agg(
        F.count_distinct("term").alias("kept"), F.sum("occurrences").alias("lang_total")
    )
    groups = (
        documents.groupBy("lang", "source")
        .agg(F.count("*").alias("texts"))
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select(
            *("lang", "source"),
            *(F.coalesce(n, F.lit(0)).alias(n) for n in ("total", "kept", "lang_total")),
        )
    )
    in_lang = Window.partitionBy("lang")
    blocks = F.floor(F.col("kept") * F.count("*").over(in_lang) / BLOCK_CELLS) + 1
    groups = written(groups.withColumn("blocks", blocks), "groups")
    shares = terms.join(groups, ["lang", "source"]).select(
        *("lang", "source", "term"),
        smoothed_share("occurrences", "total", "kept").alias("share"),
        smoothed_share("lang_occurrences", "lang_total", "kept").alias("lang_share"),
        F.pmod(F.xxhash64("term"), "blocks").alias("block"),
    )
    base = groups.select(
        *("lang", "source", F.lit(None).cast("string").alias("term")),
        F.coalesce(smoothed_share(F.lit(0), "total", "kept"), F.lit(0)).alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
    )
    pairs = (
        shares.drop("lang_share")
        .unionByName(base)
        .groupBy("lang", "block")
        .applyInArrow(_compare_sources, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    order = [F.desc("value"), F.asc("item")]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    used_more = shares.where("share > lang_share").select(
        *("lang", "source", F.col("term").alias("item")),
        (F.col("share") - F.col("lang_share")).alias("value"),
    )
    listed = top_n_per_group(used_more, ["lang", "source"], order, top_terms, "rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", rank)
        .withColumn("part", F.lit("pair"))
        .select(*columns)
        .union(listed.withColumn("part", F.lit("term")).select(*columns))
    )


#: The same result as one statement over a view called ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        coalesce(text, '') AS text
    FROM documents
), words AS (
    SELECT n, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count
    FROM words GROUP BY lang, term HAVING count(DISTINCT n) >= 30
), counted AS (
    SELECT lang, source, term, count(*) AS used FROM words GROUP BY ALL
), cells AS (
    SELECT g.lang, g.source, k.term, k.lang_count, coalesce(c.used, 0) AS used
    FROM (SELECT DISTINCT lang, source FROM texts) g
    JOIN kept k USING (lang) LEFT JOIN counted c USING (lang, source, term)
), shares AS (
    SELECT *, 1 + (1000000000::HUGEINT * (used + 5)) // (
            sum(used) OVER (PARTITION BY lang, source)
            + 5 * count(*) OVER (PARTITION BY lang, source)) AS p
    FROM cells
), lang_shares AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (lang_count + 5)) // (
            sum(lang_count) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang)) AS q
    FROM kept
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(d.value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM texts) a
    JOIN (SELECT DISTINCT lang, source FROM texts) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT s.lang, s.source, t.source AS item, sum(abs(s.p - t.p)) AS value
        FROM shares s JOIN shares t USING (lang, term) GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
), terms AS (
    SELECT lang, source, term AS item, p - q AS value
    FROM shares JOIN lang_shares USING (lang, term) WHERE used > 0 AND p > q
), ranked AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL SELECT lang, source, 'term', item, value FROM terms
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM ranked
QUALIFY part = 'pair' OR rank <= 50
"""
