"""Corpus operators against plain versions of what they compute, on rows made up here."""

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import alignment, best_fit_packing, encoding, first_places, html_paths
from blotter.llm import hyper_language, interpolated_lm, latent_decontamination, passage_chains
from blotter.llm import quality_ratio, simhash_bktree, token_files, toxicity_neighbors

RANDOM = random.Random(5)
VOCABULARY = [
    "".join(RANDOM.choice("abcdefghijklmnoprstuvwy") for _ in range(RANDOM.randint(2, 9)))
    for _ in range(3000)
]
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "é" * 5000 + " x" * 3000)]


def prose(words):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(words))


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_match_a_plain_version_and_junk_is_rejected(corpus, spark):
    good = [(k, f"{prose(40).capitalize()}.\n{prose(20)}, {prose(9)}.") for k in range(60)]
    junk = [(k, " ".join(f"{w}%%%" for w in prose(60).split())) for k in range(100, 110)]
    lines = [(200, "a b\na b\nc\n\n\na b"), (201, " ".join(["p q r s t u"] * 6)), (202, "X\nx\nX")]
    documents = corpus(good + junk + lines + ODD)
    labels = spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_ratio.quality_verdicts(documents, labels).collect()}
    for key, text in good + junk + lines + ODD:
        words, row = words_of(text), found[key]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {
            k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)
        } if len(words) < 1000 else set(range(1, len(words)))
        lines_ = [line for line in (text or "").split("\n") if words_of(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_dup_lines"] == len(lines_) - len(set(lines_))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))
    assert all(found[key]["kept"] for key, _ in good)
    assert not any(found[key]["kept"] for key, _ in junk)


def plain_simhash(text):
    words = [w.lower() for w in words_of(text)]
    runs = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(corpus):
    rows = [(k, prose(300)) for k in range(40)]
    for k in range(40, 80):
        words = rows[k % 8][1].split()
        words[RANDOM.randrange(len(words))] = "changed"
        rows.append((k, " ".join(words)))
    rows += ODD
    found = simhash_bktree.near_duplicate_groups(corpus(rows)).collect()
    marks = {key: plain_simhash(text) for key, text in rows}
    lowest = dict(zip(marks, marks, strict=True))
    for _ in rows:
        for a in marks:
            near = [b for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3]
            lowest[a] = min(lowest[b] for b in near)
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == marks
    assert {r["doc_id"]: r["component_id"] for r in found} == lowest


def test_large_shards_are_cut_without_losing_links(spark):
    center = 0x0F0F_1234_5678_9ABC
    values = {center ^ (1 << a) ^ (1 << b) for a in range(0, 60, 3) for b in range(1, 60, 7)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    split = simhash_bktree.link_fingerprints(table, 3, tree_size=10)
    whole = simhash_bktree.link_fingerprints(table, 3)
    groups = [
        sorted(map(tuple, simhash_bktree.connected_components(x).collect())) for x in (split, whole)
    ]
    assert groups[0] == groups[1] and len(groups[0]) == len(values)


def test_common_words_is_the_longest_common_subsequence():
    for _ in range(50):
        a, b = ([RANDOM.randrange(6) for _ in range(RANDOM.randrange(30))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert alignment.common_words(a, b) == best[-1, -1]


def test_edited_passages_are_found_and_cut_from_all_but_the_first(corpus):
    passage, rows = prose(70).split(), []
    for k in range(40):
        words = prose(RANDOM.randint(20, 200)).split()
        if k % 5 == 2:
            copy = list(passage)
            copy[RANDOM.randrange(10, 60)] = "edited"
            del copy[RANDOM.randrange(20, 50)]
            at = RANDOM.randrange(len(words))
            words[at:at] = copy
        rows.append((k, " ".join(words)))
    documents = corpus(rows + ODD + [(None, rows[2][1])])
    found = passage_chains.repeated_passages(documents).collect()
    assert {r["doc_id"] for r in found} == set(range(2, 40, 5))
    assert [r["doc_id"] for r in found if r["is_first"]] == [2]
    kept = passage_chains.remove_repeated_passages(documents)
    assert kept.columns == documents.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    middle = " ".join(passage[5:10])
    assert [key for key, text in texts.items() if key is not None and middle in (text or "")] == [2]
    assert all(texts[key] == text for key, text in rows if key % 5 != 2)


def test_passages_around_a_documents_own_text_are_found_one_by_one(corpus):
    opening, closing = prose(60), prose(60)
    rows = [(k, f"{opening} {prose(100)} {closing}") for k in range(4)]
    found = passage_chains.repeated_passages(corpus(rows)).collect()
    spans = sorted((r["doc_id"], r["start"] // 10, r["stop"] // 10) for r in found)
    assert spans == [(k, *span) for k in range(4) for span in ((0, 6), (16, 22))]


def test_passages_with_every_sixth_word_edited_are_all_found(corpus):
    rows = []
    for k in range(40):
        passage = prose(59).split()
        copy = list(passage)
        copy[5::6] = [f"edited{k}"] * len(copy[5::6])
        rows += [(k, f"{prose(30)} {' '.join(passage)}"), (100 + k, f"{' '.join(copy)} {prose(30)}")]
    found = passage_chains.shared_passages(corpus(rows)).collect()
    assert {(r["doc_id"], r["first_id"]) for r in found} == {(100 + k, k) for k in range(40)}


def test_passages_made_of_lines_from_other_documents_are_found(corpus):
    lines = [prose(15) for _ in range(4)]
    pairs = [f"{a} {b}" for a, b in zip(lines, lines[1:], strict=False)]
    rows = [(k, f"{prose(30)} {text} {prose(30)}") for k, text in enumerate(lines + pairs)]
    rows += [(k, f"{prose(40)} {' '.join(lines)} {prose(40)}") for k in (20, 21, 22)]
    for partitions in (1, 5):
        found = passage_chains.repeated_passages(corpus(rows, partitions)).collect()
        assert {(r["doc_id"], r["start"], r["stop"], r["first_id"]) for r in found} == {
            (k, 40, 100, 20) for k in (20, 21, 22)
        }


def test_edited_passages_of_known_lines_are_found_in_any_partitioning(corpus):
    lines = [prose(30), prose(30)]
    rows = [(k, f"{prose(30)} {line} {prose(30)}") for k, line in enumerate(lines)]
    rows += [(k, prose(80)) for k in range(2, 20)]
    for k in (20, 21, 22):
        copy = " ".join(lines).split()
        if k > 20:
            copy[k - 10], copy[k + 20] = "edited", "changed"
        rows.append((k, f"{prose(40)} {' '.join(copy)} {prose(40)}"))
    results = [
        sorted(tuple(row) for row in passage_chains.repeated_passages(corpus(rows, n)).collect())
        for n in (1, 2, 3, 5, 10)
    ]
    assert {row[0] for row in results[0]} == {20, 21, 22}
    assert all(rows == results[0] for rows in results)


def test_first_places_equal_those_of_a_plain_search(corpus, spark):
    rows = [(k * 7 - 90, " ".join(RANDOM.choices("abc", k=RANDOM.randrange(40)))) for k in range(60)]
    places = {}
    for doc, text in sorted(rows):
        words = text.split()
        for at in range(len(words) - 4):
            places.setdefault(tuple(words[at : at + 5]), []).append((doc, at))
    expected = {(*p, *all_[0]) for all_ in places.values() if len(all_) > 1 for p in all_}

    def read(batches):
        for x in first_places.read_blocks(batches):
            columns = [pa.array(np.asarray(c, np.int64)) for c in x]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "at", "first", "first_at"])

    for partitions in (1, 4):
        texts = corpus(rows, partitions).select("doc_id", "text")
        seeds = texts.mapInArrow(passage_chains._find_seeds(50), first_places.PACKED)
        found = first_places.link_to_first(seeds).mapInArrow(
            read, "doc long, at long, first long, first_at long"
        )
        found = [tuple(row) for row in found.collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_benchmark_items_are_found_verbatim_and_paraphrased(corpus, spark):
    items = [(k, f"{prose(25)}. {prose(8)}.") for k in range(12)]
    rows = [(k, prose(150)) for k in range(60)]
    for k, text in items[:10]:
        words = text.split()
        if k >= 5:  # made-up paraphrases: every sixth word is another
            words[::6] = prose(len(words[::6])).split()
        rows.append((100 + k, f"{prose(30)} {' '.join(words)} {prose(41)}"))
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    found = latent_decontamination.benchmark_leaks(corpus(rows + ODD), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + k, k) for k in range(10)}


def test_paraphrases_near_the_limit_are_found(corpus, spark):
    items, rows = [], [(k, prose(150)) for k in range(60)]
    for k in range(100):
        words, answer = prose(25).split(), prose(8)
        items.append((k, f"{' '.join(words)}. {answer}."))
        for at in RANDOM.sample(range(25), 14):  # made-up paraphrases: 19 of 33 words stay
            words[at] = RANDOM.choice(VOCABULARY)
        rows.append((100 + k, f"{prose(31)} {' '.join(words)}. {answer}. {prose(42)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = latent_decontamination.benchmark_leaks(corpus(rows), benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert pairs <= {(100 + k, k) for k in range(100)} and len(pairs) >= 90


def test_packing_fills_sequences_and_keeps_every_id(corpus):
    rows = [(k, prose(RANDOM.choice([3, 40, 400, 2500]))) for k in range(80)] + ODD
    path = vocabulary_file("word_bpe_49k.json")
    found = best_fit_packing.pack_documents(corpus(rows), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for key, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = found[found.doc_id == key].sort_values("piece")
        assert pieces.length.sum() == len(ids)
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length])
    placed = found.sort_values(["sequence_id", "offset"])
    ends = placed.offset + placed.length
    assert (ends.groupby(placed.sequence_id).shift(fill_value=0) == placed.offset).all()
    assert ends.max() <= 2048
    fewest = max(-(-found.length.sum() // 2048), (found.length > 1024).sum())
    assert found.sequence_id.nunique() <= fewest + 1


def test_encoder_gives_the_ids_of_the_whole_text():
    texts = ["a  b\n\n c \t d\xa0e's x", " ", "\n", "ΑΣ é ́x", "<|endoftext|> a", "x \n y", "İ ªº", ""]
    texts += ["end<|endoftext|>\n<|endoftext|>", "<|startoftext|>a", "<|ENDOFTEXT|> <|end", "a <| b"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = encoding.Encoder(vocabulary_file(name))
        tokenizer = Tokenizer.from_file(vocabulary_file(name))
        for text in [*texts, prose(200)]:
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip_and_keyed_access(corpus, spark, tmp_path):
    rows = [(3 * k - 50, prose(RANDOM.randrange(60))) for k in range(70)] + ODD
    path = vocabulary_file("byte_bpe_50k.json")
    manifest = token_files.write_token_files(corpus(rows), path, f"{tmp_path}/files")
    found = sorted(map(tuple, token_files.read_token_files(manifest).collect()))
    encoder, start = encoding.Encoder(path), 0
    shards = [token_files.Shard(row["path"]) for row in manifest.collect()]
    for (key, text), row in zip(sorted(rows, key=lambda x: x[0]), found, strict=True):
        data = encoder.encode(text or "") + bytes(4)
        assert row == (key, start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4
        ids = [ids for shard in shards if (ids := shard.get(key)) is not None]
        assert len(ids) == 1 and ids[0].astype("<u4").tobytes() == data
    assert all(shard.get(key) is None for shard in shards for key in (-51, 2, 10**12))


def test_perfect_hash_numbers_all_keys():
    keys = np.random.default_rng(1).choice(1 << 40, 5000, replace=False)
    slots = token_files.PerfectHash.build(keys).slots(keys)
    assert sorted(slots) == list(range(5000))


def test_language_model_base_counts_and_held_out_gain(corpus):
    common = prose(30)
    rows = [(k, f"{common} {prose(20)}") for k in range(60)] + ODD
    found = interpolated_lm.score_documents(corpus(rows), F.col("doc_id") % 5 != 0).collect()
    tokens = {key: [w.lower() for w in words_of(text)] + [None] for key, text in rows}
    trained = [w for key, words in tokens.items() if key % 5 for w in words]
    counts = {w: trained.count(w) for w in {w for words in tokens.values() for w in words[:99]}}
    distinct = len(set(trained))
    for row in found:
        words = tokens[row["doc_id"]]
        if len(words) > 99:
            continue
        base = sum(np.log10((counts[w] + 1) / (len(trained) + distinct + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base)
        assert row["n_known"] == sum(counts[w] > 0 for w in words)
        if row["doc_id"] < 60:
            assert row["score"] > row["base_score"]


def test_languages_are_told_apart_and_texts_without_letters_are_unknown(corpus, spark):
    made = {"aa": "ba da ka lo mi", "bb": "strk vlt przn ox"}  # made-up languages
    rows = [
        (k, " ".join(RANDOM.choice(made[lang].split()) for _ in range(20)), lang)
        for k, lang in enumerate(["aa", "bb"] * 20)
    ]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = hyper_language.fit_prototypes(learned)
    documents = corpus([(0, "mi lo ka ba"), (1, "przn vlt ox strk"), (2, "12 3!"), (3, None)])
    found = hyper_language.predict_language(documents, prototypes).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "aa", 1: "bb", 2: "und", 3: "und"}


def test_neighbors_are_the_nearest_examples(corpus, spark):
    rows = [(k, f"{prose(30)} {RANDOM.choice(['vile', 'foul vile'])}") for k in range(30)]
    rows += [(k, prose(30)) for k in range(30, 120)]
    labels = spark.createDataFrame([(k, int(k < 30)) for k in range(120)], "doc_id long, toxic int")
    index = toxicity_neighbors.fit_examples(corpus(rows), labels)
    vectors = np.zeros((len(index.ids), len(index.terms)))
    for term in range(len(index.terms)):
        cuts = index.cuts[term * (index.blocks + 1) : (term + 1) * (index.blocks + 1) + 1]
        vectors[index.at[cuts[0] : cuts[-1]], term] = index.value[cuts[0] : cuts[-1]]
    terms = np.arange(len(index.terms))
    own = np.ones(len(terms)) / np.sqrt(len(terms))
    _, cosine = index.nearest(terms, own)
    assert cosine == pytest.approx(np.sort(vectors @ own)[::-1][: len(cosine)])
    new = corpus([(500, f"{prose(20)} vile {prose(5)}"), (501, prose(20)), *ODD])
    score = {r["doc_id"]: r["score"] for r in toxicity_neighbors.score_toxicity(new, index).collect()}
    assert score[500] > 0.8 and max(s for key, s in score.items() if key != 500) < 0.1


def test_texts_searched_together_find_the_nearest_examples():
    random = np.random.default_rng(3)
    examples, terms, texts = 4000, 300, 150
    # Some terms are in most examples, many in a few; every fifth example is a copy.
    held = random.random((examples, terms)) < 0.9 / np.arange(1, terms + 1)
    held[np.arange(examples), random.integers(0, terms, examples)] = True
    vectors = held * random.uniform(0.5, 3, (examples, terms))
    vectors[::5] = vectors[1::5]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    example, term = np.nonzero(vectors)
    table = pd.DataFrame(
        {"example": example, "term": term, "value": vectors[example, term], "toxic": example % 2}
    )
    index = toxicity_neighbors.ExampleIndex(np.arange(terms), np.ones(terms), table, 0.1)
    assert 0 < len(index.frequent) < terms
    queries = vectors[random.integers(0, examples, texts)] + vectors[:texts]
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    text, term = np.nonzero(queries)
    cosine = queries @ vectors[index.ids].T
    blocks = np.maximum.reduceat(cosine, np.arange(0, examples, toxicity_neighbors.BLOCK), axis=1)
    assert index.bounds(text, term, queries[text, term]) == pytest.approx(blocks, abs=1e-5)
    found = dict(index.scores(text, term, queries[text, term]))
    assert len(found) == texts
    for k, (score, ids, cosines) in found.items():
        nearest = np.sort(cosine[k])[::-1][: toxicity_neighbors.NEIGHBORS]
        assert cosines == pytest.approx(nearest)
        assert vectors[ids] @ queries[k] == pytest.approx(nearest)
        votes = nearest @ (np.array(ids) % 2) + 0.1
        assert len(set(ids)) == len(ids) and score == pytest.approx(votes / (nearest.sum() + 1))


def test_main_text_is_the_article_alone():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header>
    <div id="cookie-notice">We use cookies, as all do.</div><nav><a>One</a> <a>Two</a></nav>
    <div><div class="post"><h2>Head &amp; line</h2><p>First, with <i>some</i>thing long
    enough, to be content.<p>Short.</p><ul><li>Item.<li>Next.</ul></div><aside>Side, text.</aside>
    <div class="comments"><p>Reader: I think, that this is, long.</p></div></div>
    <form><label>Mail</label></form><footer>&copy; x</footer></body></html>"""
    expected = "Head & line First, with something long enough, to be content. Short. Item. Next."
    assert html_paths.main_text(page) == expected
    assert [html_paths.main_text(x) for x in (None, "", "<p", "<p> <b>a")] == ["", "", "<p", "a"]


def test_main_text_has_the_lead_and_title_beside_nested_text():
    body = "".join(f"<p>{prose(40)}, {prose(20)}.</p>" for _ in range(6))
    lead = f"<div class='lead'><p>{prose(30)}, {prose(9)}.</p></div>"
    for between in (lead, ""):
        page = f"""<body><nav>Menu</nav><article><h1>Title</h1>{between}<div class="body">
        <div class="text">{body}</div></div></article><footer>End</footer></body>"""
        expected = " ".join(re.sub("<[^>]*>", " ", f"Title {between} {body}").split())
        assert html_paths.main_text(page) == expected


def test_names_of_layouts_and_headings_do_not_hide_the_article():
    text = f"{prose(40)}, {prose(30)}."
    article = f"<h2 class='section-header'>Part</h2><p>{text}</p><p>{text}</p>"
    comments = f"<div class='comments'>{f'<p>{text}</p>' * 20}</div>"
    for name in ("layout has-sidebar", "no-sidebar", "page"):
        for rest in ("", comments):
            page = f"""<body><div class="{name}"><article><div class="post-header"><h1>Title</h1>
            </div>{article}</article><div class="sidebar"><p>Side, text.</p></div>{rest}</div></body>"""
            assert html_paths.main_text(page) == f"Title Part {text} {text}"


def test_operators_take_empty_tables(corpus, spark):
    none = corpus([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        quality_ratio.quality_verdicts(none, labels),
        simhash_bktree.near_duplicate_groups(none),
        passage_chains.repeated_passages(none),
        latent_decontamination.benchmark_leaks(none, benchmark),
        best_fit_packing.pack_documents(none, vocabulary_file("word_bpe_49k.json")),
        token_files.encoded_documents(none, vocabulary_file("byte_bpe_50k.json")),
        interpolated_lm.score_documents(none, F.lit(True)),
        hyper_language.predict_language(none, hyper_language.fit_prototypes(none)),
        toxicity_neighbors.score_toxicity(none, toxicity_neighbors.fit_examples(none, labels)),
    ):
        assert result.count() == 0
