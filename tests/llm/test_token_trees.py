from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.llm import byte_pairs, tables, token_trees
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, make_df, rows_of

RANKS = tables.read_ranks()
ENCODING = tables.byte_pair_encoding(RANKS)
COUNTS = byte_pairs.PreTokenCounts(RANKS)
FRAGMENTS = st.sampled_from(
    ["'", "l", "s", "re", " ", "  ", "\n", "7", "é", "😀", "!", " a b c d e f g h"]
)
TEXTS = st.lists(FRAGMENTS, max_size=80).map("".join)
EDITS = st.lists(
    st.tuples(st.integers(-3, 300), st.integers(-2, 60), TEXTS | FRAGMENTS), max_size=8
)


def count(text: str | None) -> int:
    return len(ENCODING.encode_ordinary(text or ""))


@given(TEXTS, EDITS)
@settings(max_examples=400)
def test_incremental_token_count_matches_full_reencoding(text, edits):
    tree = token_trees.TokenTree(text, COUNTS.__getitem__)
    for start, n_removed, replacement in edits:
        tree.edit(start, start + n_removed, replacement)
        text = (
            text[: max(start, 0)]
            + replacement
            + text[max(start, start + n_removed, 0) :]
        )
        assert (tree.text, tree.chars[1], tree.n_tokens) == (
            text,
            len(text),
            count(text),
        )
    for sums in (tree.chars, tree.tokens):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_editing_long_text_reencodes_only_a_small_region():
    tree = token_trees.TokenTree(generate_text(0, 50_000), COUNTS.__getitem__)
    tree.edit(100_000, 100_005, " new words ")
    assert tree.n_tokens == count(tree.text) and tree.reencoded_chars < 300


def test_counts_tokens_in_very_long_pre_token():
    tree = token_trees.TokenTree("ab" * 200_000, COUNTS.__getitem__)
    tree.edit(5, 6, " ")
    assert tree.n_tokens == count(tree.text)


def test_stale_tree_is_rebuilt_for_different_text_of_same_length():
    stored_tree = token_trees.TokenTree("the cat sat down", COUNTS.__getitem__).stored()
    assert token_trees.TokenTree(
        "q1 z2 x3 j4 k5 7", COUNTS.__getitem__, stored_tree
    ).n_tokens == count("q1 z2 x3 j4 k5 7")
    assert token_trees.TokenTree("the cat sat down", None, stored_tree).n_tokens == 4


def test_stored_trees_support_incremental_edits(spark, tmp_path):
    rows = with_edge_case_rows([generate_text(seed, 300) for seed in range(4)])
    token_trees.count_tokens(documents(spark, rows)).write.parquet(
        str(tmp_path / "trees")
    )
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    edits = F.array(F.struct(F.lit(2), F.lit(9), F.lit("'ll 😀")))
    edited_df = token_trees.count_tokens(
        stored_df.withColumn("edits", edits), edits="edits", tree="tree"
    )
    texts = [
        (doc_id, text or "", (text or "")[:2] + "'ll 😀" + (text or "")[9:])
        for doc_id, text in rows
    ]
    expected = [(doc_id, new, count(old), count(new), 1) for doc_id, old, new in texts]
    assert_same_rows(
        edited_df.select("doc_id", "text", "n_tokens_before", "n_tokens", "n_edits"),
        expected,
    )


def test_handles_null_edit_fields_and_empty_input(spark):
    edits = [
        None,
        {"end": 2, "replacement": "x"},
        {"start": 1, "replacement": "+"},
        {"start": 3, "end": 99},
    ]
    schema = f"doc_id long, text string, edits {token_trees.EDITS_TYPE}"
    docs_df = make_df(spark, schema, [(1, "abcdef", edits), (2, "abc", None)])
    assert rows_of(token_trees.count_tokens(docs_df, "edits"), "text", "n_edits") == [
        ("a+b", 2),
        ("abc", 0),
    ]
    assert token_trees.count_tokens(documents(spark, [])).count() == 0
