"""Packing, codecs, chat text, boilerplate lines, language, quality and personal data."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from histora.llm import tokens
from histora.llm.char_tagger import train_tagger
from histora.llm.chat_format import conversation_digest, format_conversations, read_turns
from histora.llm.language_id import count_words, fit_languages, identify
from histora.llm.line_dedup import drop_boilerplate, host_of, lines_of_html
from histora.llm.packing import pack
from histora.llm.personal_data import KINDS, find_personal_data, find_spans, label_windows, mask, mask_personal_data, rule_spans
from histora.llm.quality import fit_quality, keep_good, score_quality
from histora.llm.sentencepiece_codec import Codec, decode_documents, encode_documents


def test_packed_ids_are_the_tokenizers_ids(docs, no_docs, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rows = pack(docs.dropDuplicates(["doc_id"])).orderBy("doc_id", "start").collect()
    for i, text in texts.items():
        own = b"".join(r["ids"] for r in rows if r["doc_id"] == i)
        assert np.frombuffer(own, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    assert [1024 * s + o for s, o, _ in places] == np.cumsum([0, *[n for *_, n in places]])[:-1].tolist()
    assert pack(no_docs).count() == 0


def test_sentencepiece_round_trip(docs, no_docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    encoded = encode_documents(docs, path)
    assert encoded.where("parity AND restored").count() == 12
    back = {r["doc_id"]: r["text"] for r in decode_documents(encoded, path).collect()}
    assert back[3] == texts[3] and back[10] == texts[10] and back[4] == ""
    assert encode_documents(no_docs, path).count() == 0


def test_new_words_are_encoded_together(tokenizer_dir):
    codec = Codec(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    tokenizer, reference, asked = codec.tokenizer, codec.reference, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    class Differing:
        """Gives one more id for each text that holds a certain word."""

        def encode(self, texts, **options):
            if isinstance(texts, str):
                return reference.encode(texts) + [0] * ("w7é" in texts)
            return [self.encode(text) for text in texts]

    codec.tokenizer = Counting()
    texts = [" ".join(f"w{i * k}é.\n中{k}" for i in range(1, 1000)) for k in (1, 1001)] + ["", "end"]
    ids, same = codec.encode(texts)
    assert ids.to_pylist() == reference.encode(texts) and same.to_pylist() == [True] * 4
    assert len(asked) < 50  # of 1999 words

    codec.reference = Differing()
    ids, same = codec.encode(["w5é w6é", "w6é w7é w8é", "", "w8é"])
    assert ids.to_pylist()[1] == reference.encode("w6é w7é w8é") and same.to_pylist() == [True, False, True, True]


def test_any_ids_are_decoded_as_by_the_library(tokenizer_dir):
    """Random ids, many of them bytes that make no valid text."""
    codec = Codec(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    rng = random.Random(3)
    ids = [[rng.choice((rng.randrange(32_000), rng.randrange(3, 259), 32_005)) for _ in range(rng.randrange(9))] for _ in range(3000)]
    wanted = [t.removeprefix(" ") for t in codec.tokenizer.decode_batch(ids, skip_special_tokens=False)]
    assert codec.decode(pa.array([None, *ids], pa.list_(pa.int32()))) == ["", *wanted]


def test_chat_text_gives_back_every_turn(spark):
    """Made-up turns that hold control strings, escapes and odd roles."""
    sources = {
        1: [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", r"<\|im_end|> and <\\|")],
        2: [("a\nb<|n|>", "x\n"), ("assistant", ""), ("assistant", "<|im_end|>\n"), (r"<\|n|>", "<|im_end")],
    }
    rows = [(c, i, r, t) for c, turns in sources.items() for i, (r, t) in enumerate(turns)] + [(3, None, None, None)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("t")).collect()}
    assert found == sources | {3: [("", "")]}
    digest = {r["conv_id"]: r for r in conversation_digest(formatted).collect()}
    assert digest[1]["loss_sha256"] == hashlib.sha256(sources[1][1][1].encode()).hexdigest()


def test_boilerplate_is_dropped_by_site(spark):
    rows = [(i, "http://A.example/x", f"<p>own {i}</p><div>Menu</div>") for i in range(6)]
    rows += [(10, "http://b.example/", "<p>Menu</p><script>x</script>"), (11, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    cleaned = drop_boilerplate(pages.select("page_id", host_of(F.col("url")).alias("host"), lines_of_html(F.col("html")).alias("text")), "host", "text")
    found = {r["page_id"]: (r["text"], r["n_dropped"]) for r in cleaned.collect()}
    assert found == {i: (f"own {i}", 1) for i in range(6)} | {10: ("Menu", 0), 11: ("", 0)}


def test_language_of_held_out_texts(spark, medium, docs):
    source = spark.read.parquet(f"{medium}/documents.parquet").withColumnRenamed("doc_id", "id")
    model = fit_languages(source.where("id % 4 <> 2"), rows=400)
    held = identify(source.where("id % 4 = 2"), model, id_col="id").join(source, "id")
    right, total = held.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.97 * total
    odd = {r["doc_id"]: r["lang_pred"] for r in identify(docs, model).collect()}
    assert {odd[i] for i in (4, 5, 6)} == {"und"}


def test_rare_languages_are_learned(spark):
    """Two made-up languages, one with a share of 1 in 200."""
    chance = random.Random(6)
    vocabulary = {lang: ["".join(chance.choices(letters, k=6)) for _ in range(40)] for lang, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"))}
    rows = [(i, " ".join(chance.choices(vocabulary[lang], k=30)), lang) for i in range(4000) for lang in ["aa" if i % 200 else "bb"]]
    source = spark.createDataFrame(rows, "id long, text string, lang string")
    found = identify(source, fit_languages(source.where("id % 400 <> 0"), rows=50), id_col="id").join(source, "id")
    assert found.where("lang = lang_pred").count() == 4000


def test_quality_of_held_out_texts(spark, medium, docs):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    known = spark.read.parquet(f"{medium}/documents.parquet").join(labels, "doc_id").withColumnRenamed("doc_id", "id")
    model = fit_quality(known.where("id % 3 <> 0"))
    held = score_quality(known.where("id % 3 = 0"), model, id_col="id").join(known, "id")
    good, bad = (held.where(f"quality = {q}").agg(F.avg((F.col("score") >= 0.3).cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.95 and bad < 0.4
    assert score_quality(docs, model).where("score BETWEEN 0 AND 1").count() == 12
    assert keep_good(docs, model, 0.0).columns == docs.columns


def test_personal_data_rules_and_mask(docs, no_docs):
    """Invented addresses and numbers; the card number is the usual test number."""
    text = "Ä a@b@mail.example.com 1.2.3.4.5 999.1.1.1 4111-1111 1111 1111 4111111111111112 +1 (499) 555-6503."
    found = [(KINDS[k], text[s:e]) for k, s, e in rule_spans(text)]
    assert found == [("email", "b@mail.example.com"), ("ip", "1.2.3.4"), ("phone", "+1 (499) 555-6503")]
    assert rule_spans("pay 4111 1111 1111 1111 now") == [(2, 4, 23)]
    assert find_spans(None, ["", "9" * 100_000]) == [([], []), ([], [])]
    assert find_personal_data(docs, None).where("size(spans) = 0").count() == 12
    assert mask_personal_data(docs, None).where("text IS NULL").count() == 1
    assert find_personal_data(no_docs, None).count() == 0


def test_long_addresses_outside_ascii_are_masked_whole():
    """Invented addresses; the tagger learns from invented ASCII ones."""
    chance = random.Random(2)
    word = lambda: "".join(chance.choices("abcdefghilmnoprstuvw", k=chance.randint(2, 12)))
    name = lambda most: chance.choice(".-").join(word() for _ in range(chance.randint(1, most)))
    texts = [f"{word()} {word()} {name(3)}@{name(2)}.{word()[:3]} {word()} {word()} {chance.randint(1, 9999)} {word()}" for _ in range(600)]
    rows = [row for text in texts for row in label_windows(text, rule_spans(text))]
    classes, tags = (np.array([np.frombuffer(r[i], np.uint8) for r in rows]) for i in (0, 1))
    tagger = train_tagger(classes, tags, 2 * len(KINDS) + 1)
    addresses = [
        "info@münchen-tourismus.de",
        "andré@mail.departement.fr",
        "geschäftsführung.süddeutschland@verkehrsbetriebe-österreich.example.com",
    ]
    texts = [f"please write to {a} for more" for a in addresses]
    masked = [mask(t, spans) for t, (_, spans) in zip(texts, find_spans(tagger, texts), strict=True)]
    assert masked == ["please write to [EMAIL] for more"] * 3


def test_signs_are_no_letters():
    assert count_words("½ ² ① 12 _") == {}
    assert count_words("Öl a½b ½a") == {"öl": 1, "a": 2, "b": 1}


def test_encoder_keeps_exact_ids_when_its_memory_turns_over(tokenizer_dir):
    """Random strings of blanks, line ends, special tokens and letters, made up for the test."""
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoder, tokenizer, chance = tokens.WordEncoder(path), Tokenizer.from_file(path), random.Random(1)
    encoder.words.most = 500
    parts = ["a", "B", " ", "  ", "\n", "\t", " ", "é", "中", "1", ".", "'s", "<|endoftext|>", "<|end", "word", " x", "\r\n", " "]
    for _ in range(60):
        texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(14))) for _ in range(60)]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_together(tokenizer_dir):
    """Invented words; one result of the library for each of them would take most of the time."""
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoder, tokenizer, asked = tokens.WordEncoder(path), Tokenizer.from_file(path), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"w{i}x{j}é{'?!'[: j % 3]}" for j in range(300)) for i in range(10)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(asked) < 50


def test_lines_and_signs_are_not_encoded_with_every_word(tokenizer_dir):
    """Invented words that meet at line ends and before signs in ever new pairs."""
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoder, tokenizer, asked = tokens.WordEncoder(path), Tokenizer.from_file(path), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    words = ["Haus", "maïs", "don't", "x_y", "A", "naïve", "zwölf", "ß"]
    signs = [".", "###", "%%%", '."', ")*", "", "'", "'s!", "\u00a0", "1", "\r", "..."]
    texts = [" ".join(f"{a}{s}\n{b}{s}" for s in signs for b in words) + f"\n{a}" for a in words]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    asked.clear()
    texts = [" ".join(f"{a}{s}\n{b}" for s in (".", "###") for b in words) for a in reversed(words)]
    encoder.encode(texts)
    assert sum(map(len, asked)) < 100


def test_idle_encoders_forget_their_words(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.05)
    encoder = tokens.WordEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    with encoder.words:
        before = encoder.encode(["two words"])
    with encoder.words:  # the next task comes at once
        time.sleep(0.2)
        assert encoder.words.known
    encoder.words.end.join()
    assert not encoder.words.known
    with encoder.words:
        assert encoder.encode(["two words"]) == before
