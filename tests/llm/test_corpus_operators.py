"""The corpus operators on small made-up texts, against plain Python versions."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import chat, decontamination, language, near_duplicates, pieces, quality, repeats, surrogates, token_lengths, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, severity string, score string, n_entities string"


def words(n, seed):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


def made_up_texts():
    base = words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    passage = " ".join(words(60, 2))
    return [
        None, "", " \n\t", "one two", "ONE two", "two one", " ".join(base), " ".join(base), " ".join(near),
        passage + " " + " ".join(words(200, 3)), " ".join(words(200, 4)) + " " + passage, "same same same same " * 80,
        "é" * 150 + "x", "é" * 150 + "y", "nul \0 sign ▁ and \U0001f600\n\n", " ".join(words(5000, 5)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, "s", "c", "n") for i, t in enumerate(made_up_texts())], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_text_statistics(docs):
    got = by_id(quality.text_statistics(docs).drop("h"))
    for i, text in enumerate(made_up_texts()):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        often = Counter(triples)
        repeated = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        expected = (len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == expected


def test_quality_prefers_what_trusted_texts_say(spark, no_docs):
    good, bad = words(40, 6), words(40, 7)
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(good if i % 2 else bad, 80))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality.likelihood_ratios(docs, docs.where("doc_id % 2 = 1 and doc_id < 40"))
    assert all(r["kept"] == (r["doc_id"] % 2 == 1) for r in quality.judge(docs, ratios).collect())
    assert quality.judge(no_docs, ratios).count() == 0


def test_context_table(spark):
    lengths = [0, 0, 3, 5, 5, 2000, 4000]
    table = token_lengths.context_table(token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")))
    for r in table.collect():
        assert r["docs_longer"] == sum(n > r["n_tokens"] for n in lengths)
        assert r["tokens_kept"] == sum(min(n, r["n_tokens"]) for n in lengths)
    for r in token_lengths.truncated_totals(table, [0, 4, 1999, 9999]).collect():
        assert r["tokens_kept"] == sum(min(n, r["context_limit"]) for n in lengths)


def test_token_lengths_of_odd_texts(docs, no_docs):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    assert token_lengths.token_lengths(docs, ranks).where("n_tokens = 0").count() == 2
    assert token_lengths.context_table(token_lengths.length_histogram(token_lengths.token_lengths(no_docs, ranks))).count() == 0


def test_removed_repeats_match_brute_force(docs, no_docs):
    assert_repeats_removed(made_up_texts(), by_id(repeats.without_repeats(docs)))
    assert repeats.without_repeats(no_docs).count() == 0


def test_a_passage_of_many_documents_is_not_merged_in_one_task(spark, monkeypatch):
    passage, merged = " ".join(words(19, 16)), repeats._later_copies
    texts = [" ".join([*words(20, 100 + i), passage, *words(20, 200 + i % 50)]) for i in range(80)]

    def merged_few(rows):
        assert len(rows) < 80
        return merged(rows)

    monkeypatch.setattr(repeats, "GROUP", 10)
    monkeypatch.setattr(repeats, "_later_copies", merged_few)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert_repeats_removed(texts, by_id(repeats.without_repeats(docs)))


def assert_repeats_removed(texts, got):
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = bytes(b for b, gone in zip(data, removed, strict=True) if not gone)
        assert (got[i]["n_bytes"], bytes(got[i]["kept"])) == (len(data), kept)
        assert got[i]["n_spans"] == np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)


def brute_force_groups(texts):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_near_duplicate_groups_match_brute_force(spark, docs, no_docs, monkeypatch):
    rng = np.random.default_rng(9)
    base, texts = words(60, 10), made_up_texts()
    for _ in range(60):  # a group whose members are similar to some others only
        texts.append(" ".join(w if rng.random() > 0.025 else "x" + w for w in base))
    more = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = brute_force_groups(texts)
    for block in (near_duplicates.BLOCK_SHINGLES, 500):  # the small bound splits clusters into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        got = by_id(near_duplicates.similar_groups(more))
        assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == expected
    assert near_duplicates.similar_groups(no_docs).count() == 0


def test_one_row_of_a_repeated_document_stays(spark):
    text = " ".join(words(30, 17))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "other words")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_per_group(spark, docs, "").collect()) == [1, 3]


def test_pieces_are_lossless_and_reproducible(docs, no_docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    coded = pieces.encode(docs, F.col("doc_id"), model)
    rows = coded.select("doc_id", "pieces", pieces.decode(F.col("pieces"), model, docs.sparkSession).alias("back")).collect()
    texts = made_up_texts()
    assert all(r["back"] == texts[r["doc_id"]] for r in rows)
    again = by_id(pieces.encode(docs.repartition(7), F.col("doc_id"), model))
    other = by_id(pieces.encode(docs, F.col("doc_id"), model, seed=1))
    assert all(r["pieces"] == again[r["doc_id"]]["pieces"] for r in rows)
    assert other[15]["pieces"] != again[15]["pieces"]
    assert pieces.encode(no_docs, F.col("doc_id"), model).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        return pieces.Vocabulary(f.read(), 1.0)


def segmentations(part, vocabulary):
    """Every way to cut ``part`` into pieces, as ids, with its weight."""
    if not part:
        return {(): 1.0}
    found = Counter()
    for n in range(1, len(part) + 1):
        piece = vocabulary.ids.get(part[:n])
        if piece is not None:
            for rest, weight in segmentations(part[n:], vocabulary).items():
                found[(piece, *rest)] += float(np.exp(vocabulary.weights[piece])) * weight
    return found


@pytest.mark.parametrize("text", ["   the", " cats", "sampled"])
def test_segmentations_are_drawn_by_their_weight(vocabulary, text):
    ways, n = segmentations(text.replace(" ", pieces.SPACE), vocabulary), 30_000
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(977)
    ids, counts = pieces.segment([text] * n, seeds, vocabulary)
    together = Counter(tuple(map(int, found)) for found in np.split(ids, np.cumsum(counts)[:-1]))
    alone = Counter(tuple(pieces.sample_long(text.replace(" ", pieces.SPACE), seed, vocabulary)) for seed in seeds[:5000])
    assert set(together) <= set(ways)
    for way, weight in ways.items():
        share = weight / sum(ways.values())
        assert abs(together[way] / n - share) < 0.015 and abs(alone[way] / 5000 - share) < 0.03


def test_long_runs_keep_all_their_pieces(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK", 1000)
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = ["x" + " " * 16 + "y", "the" * 2000 + "▁é\n" + "the" * 100 + " end", " ".join(words(900, 9)), None, "\n" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = pieces.encode(docs, F.col("doc_id"), model)
    rows = by_id(coded.withColumn("back", pieces.decode(F.col("pieces"), model, spark)))
    assert [rows[i]["back"] for i in range(5)] == texts
    spaces = pieces.segment([texts[0]] * 500, np.arange(500, dtype=np.uint64), vocabulary)[1]
    assert spaces.min() == 3
    # Pieces also lie across the 31st and the 255th character of a word.
    ends = np.cumsum([len(vocabulary.decoded[i]) for i in rows[1]["pieces"]])
    assert not {31, 255, 1000} <= set(ends.tolist())


def test_reparameterised_questions_are_found(spark, docs):
    # Made-up question with its numbers, names and units changed.
    item = "Ann has 7 apples and 2 cm of string, how many apples does Ann eat each day?"
    texts = [
        "Well. Tom has 3 apples and 4.5 kg of string, how many apples does Tom eat each day? Yes",
        "Well. Tom has 3 apples and 4.5 kg of string, how many apples does Bob eat each day? Yes",
        item, None, "",
    ]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "")], "item_id long, text string")
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(decontamination.contamination(asked, benchmark))
    assert [found[i]["contaminated"] for i in range(5)] == [True, False, True, False, False]
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def verdicts(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = by_id(decontamination.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark))
    return [found[i]["item_id"] for i in range(len(texts))]


def test_benchmark_copies_in_any_letter_case_are_found(spark):
    # Made-up question.
    item = "Last May Ann Abel of Bern sold 7 cm of ribbon to Tom, who gave Ann 3 coins. What did Tom pay?"
    assert verdicts(spark, [item], [item.upper(), item.lower(), item.title(), item.upper()[:30]]) == [0, 0, 0, None]


def test_short_questions_are_found_in_long_texts(spark):
    # Made-up texts around short questions.
    before, after = " ".join(words(30, 14)), " ".join(words(30, 15))
    items = ["Which river crosses Bern?", "Name the longest river here", "What is the capital of France?", "Who wrote Faust?", "What is 5 plus 7?"]
    inside = [*items, items[2].upper(), "What is the capital of Spain?", "Paris is the capital of France.", "the longest river", ""]
    assert verdicts(spark, items, [f"{before}. {q} {after}" for q in inside]) == [0, 1, 2, 3, 4, 2, 2, None, None, None]
    assert verdicts(spark, items, inside[:5]) == [0, 1, 2, 3, 4]


def test_one_changed_opener_does_not_hide_a_copy(spark):
    # Made-up question; the copies change the word that opens one sentence.
    item = "The red barn holds nine cows. The old farmer sells two of them at the market and buys a horse. How many cows are left in the barn?"
    copies = [item.replace("The old", "That old"), item.replace("The red", "A red"), item.replace("The red barn holds nine cows. The", "The cows. That")]
    assert verdicts(spark, [item], copies) == [0, 0, 0]


def test_chat_windows_read_back(spark):
    # Made-up turns, some full of control strings.
    rows = [(1, 0, "system", "Be <s>brief</s>."), (1, 1, "user", None), (2, 0, None, "a"), (2, 0, None, "a"), (3, None, "assistant", "")]
    rows += [(1, t, ("user", "assistant")[t % 2 == 0], f"turn {t} <|end|> <\\|x [INST] " + "word " * (t % 40)) for t in range(2, 90)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 120, 30)
    got = by_id(chat.conversation_digests(windows), "conv_id")
    grouped = defaultdict(list)
    for conv, turn, role, text in rows:
        grouped[conv].append((-1 if turn is None else turn, role or "", text or ""))
    for conv, turns in grouped.items():
        written = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        learned = "".join(text for _, role, text in sorted(turns) if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), hashlib.sha256(written.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where(F.regexp_count("text", F.lit(chat.TOKEN)) > 400).count() == 0


def test_surrogates_keep_type_and_distinctness(spark, docs, no_docs):
    key = b"k" * 32
    numbers = {surrogates.surrogate("phone", f"+1 (555) 010-{n:04d}", key) for n in range(3000)}
    assert len(numbers) == 3000 and all(re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", n) for n in numbers)
    assert surrogates.checksum_holds(surrogates.surrogate("card", "4111 1111 1111 1111", key))
    assert surrogates.surrogate("name", "Mrs. Anna Abel", key).split()[1] in surrogates.FEMALE
    # Made-up personal data.
    text = "Mail jo.doe@mail.example.com or JO@x.org, 10.0.0.7, +1 (555) 010-9999; again jo.doe@mail.example.com"
    row = surrogates.replace_entities(spark.createDataFrame([(text,)], "text string"), "key").first()
    mails = re.findall(r"\S+@[\w.]+", row["text"])
    assert row["n_entities"] == 5 and mails[0] == mails[2] != mails[1] and "jo.doe" not in row["text"]
    assert surrogates.replace_entities(docs, "key").where("text is null").count() == 1
    assert surrogates.replace_entities(no_docs, "key").count() == 0


def test_later_mentions_national_numbers_and_assigned_secrets_are_replaced(spark):
    # Made-up personal data and credentials.
    text = "Mrs Anna Abel came. Abel said: call (555) 010-1234, 555-010-9876 or 0171 234 5678. ANNA ABEL left. api_key=Zx81-Qwerty_77 password: hunterly"
    row = surrogates.replace_entities(spark.createDataFrame([(text,)], "text string"), "key").first()
    given, surname = re.match(r"Mrs (\w+) (\w+) came", row["text"]).groups()
    assert f"{surname} said" in row["text"] and f"{given} {surname} left".upper() in row["text"].upper()
    assert re.search(r"call \(\d{3}\) \d{3}-\d{4}, \d{3}-\d{3}-\d{4} or 0\d{3} \d{3} \d{4}\.", row["text"])
    assert not re.search("abel|anna|010-1234|010-9876|234 5678|Zx81|hunterly", row["text"], re.I)
    assert row["n_entities"] == 8 and "api_key=" in row["text"] and "password: " in row["text"]
    plain = "The key: patience. sorted(x, key=len) has token = tokens[0] on 2020-01-02, 1 000 000 times"
    assert surrogates.replaced(plain, {}) == (plain, 0)


def test_languages_are_told_apart(spark, docs, no_docs):
    rng = np.random.default_rng(11)
    texts = {lang: [" ".join("".join(rng.choice(syllables, 3)) for _ in range(50)) for _ in range(12)] for lang, syllables in (("aa", ["ka", "lo", "mi"]), ("bb", ["sch", "ung", "er"]))}
    labelled = spark.createDataFrame([(i, t, lang) for lang, ts in texts.items() for i, t in enumerate(ts[:8])], "doc_id long, text string, lang string")
    samples = language.language_samples(labelled)
    unseen = spark.createDataFrame([(lang, t) for lang, ts in texts.items() for t in ts[8:]], "lang string, text string")
    assert language.identify(unseen, samples).where("lang != lang_pred").count() == 0
    assert language.identify(docs, samples).where("lang_pred = 'und' and score = 0").count() == 3
    assert language.identify(docs, {}).where("lang_pred != 'und'").count() == 0
    assert language.identify(no_docs, samples).count() == 0


def test_severity_learns_words_and_their_beginnings(spark, docs, no_docs):
    rng = np.random.default_rng(12)
    rows = [(i, " ".join([*rng.choice(words(300, 13), 40), *(["grumbled", "grumbles"][i % 2 :: 2] * (i % 5 == 0) * (1 + i % 3))]), int(i % 5 == 0)) for i in range(300)]
    model = toxicity.fit(spark.createDataFrame(rows[:200], "doc_id long, text string, toxic int"))
    rest = toxicity.severity(spark.createDataFrame(rows[200:], "doc_id long, text string, label int"), model)
    assert rest.where("toxic != (label = 1)").count() == 0
    assert model.thresholds == sorted(model.thresholds)
    assert toxicity.severity(docs, model).where("toxic").count() == 0
    nothing = toxicity.fit(no_docs.select("doc_id", "text", F.lit(1).alias("toxic")))
    assert toxicity.severity(docs, nothing).where("toxic").count() == 0
