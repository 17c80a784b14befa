"""Compare BPE with the ``tokenizers`` library, including on synthetic adversarial texts."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listening_enrich.llm import corpus, queries
from listening_enrich.llm.bpe import BpeTokenizer
from listening_enrich.llm.bpe_vocabulary import Vocabulary
from listening_enrich.llm.transducer import Transducer
from tests.helpers import make_df, collect_sorted_rows, get_study_dir
from tests.llm.corpora import documents, generate_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's DON'T we'Re ''s 12,345.6 ½²",
    "ΟΔΟΣ İstanbul Straße ǅ cafe\N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON}",
    "a\x1cb\x85c\xa0d\N{ZERO WIDTH SPACE}e\N{IDEOGRAPHIC SPACE}f\0\x7f",
    "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|> <<|endoftext|>>",
    "日本語のテキスト 👩\N{ZERO WIDTH JOINER}🚀 “quoted”—dash…",
    "a" * 20_001 + " " + "the" * 43 + " " + "!" * 129,
    " ".join(generate_words(1, 60_000)),
    " ".join(
        f"a{chr(codepoint)}B{chr(codepoint)}."
        for codepoint in [*range(0x500), *range(0x2000, 0x2070)]
    ),
]
WORD_STRATEGY = st.text("abé", max_size=5).map(str.encode)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_FILE)
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 3)).map(tuple), min_size=1),
    st.lists(WORD_STRATEGY),
)
def test_transducer_matches_only_lexicon_words(lexicon, extra_words):
    words = [*extra_words, *lexicon]
    is_known, ids = Transducer.compile(lexicon).look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert list(map(tuple, ids.to_pylist())) == [
        lexicon[word] for word in words if word in lexicon
    ]


def test_transducer_shares_suffixes_and_supports_memory_mapping(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 3, b"ing": 4}
    lexicon = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.memory_map(str(tmp_path / "lexicon"))
    assert len(transducer.arcs) == len("wt" + "alk" + "ed" + "ing") + 1
    assert not transducer.arcs.flags.writeable
    assert transducer.look_up(pa.array([b"talking", b"walked"]))[1].to_pylist() == [
        [2, 4],
        [1, 3],
    ]


@pytest.mark.parametrize("lexicon_rows", [0, 10_000], ids=["all merged", "looked up"])
def test_encode_and_decode_match_reference_tokenizer(
    spark, library, tmp_path, lexicon_rows
):
    rng = random.Random(11)
    codepoints = [*range(0x20, 0x7F)] * 600 + [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(map(chr, rng.choices(codepoints, k=200))) for _ in range(300)),
    ]
    docs_df = documents(spark, enumerate([*texts, texts[3]]))
    tokenizer = BpeTokenizer.compile(
        docs_df.limit(lexicon_rows),
        corpus.load_vocabulary(),
        lexicon_path=str(tmp_path / f"of-{lexicon_rows}.fst"),
    )
    encoded_df = docs_df.select("doc_id", tokenizer.encode("text").alias("ids"))
    actual = collect_sorted_rows(
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
    )
    assert (
        len(actual) == len(texts) + 1 and collect_sorted_rows(encoded_df.limit(0)) == []
    )
    for (_, ids, decoded), text in zip(actual, [*texts, texts[3]]):
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)

    invalid_ids_df = make_df(
        spark, "ids array<int>", [([None, 320, -1, 10**6, 321],), (None,)]
    )
    assert collect_sorted_rows(invalid_ids_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("a</w> b</w>",),
    ]


def test_token_digests_match_reference_tokenizer(spark, library):
    def compute_digests(doc):
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(f"{get_study_dir('sf0.001')}/documents.parquet").to_pylist()
    assert collect_sorted_rows(
        queries.token_digests(spark, get_study_dir("sf0.001"))
    ) == sorted(map(compute_digests, docs))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
