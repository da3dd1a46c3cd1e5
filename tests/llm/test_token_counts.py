from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from leadhouse.llm.corpus import resolve_tokenizer_path
from leadhouse.llm.queries import WORD_PIECES
from leadhouse.llm.token_counts import WORD, PieceCounter, count_tokens, parse_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=15)


def greedy_count(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return None
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(max_examples=600, deadline=None, database=None)
@given(
    PIECES,
    PIECES,
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=20),
    st.sets(st.sampled_from("abc")),
)
def test_piece_counter_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, words, letters
):
    initial_pieces, continuation_pieces = (
        initial_pieces | letters,
        continuation_pieces | letters,
    )
    counter = PieceCounter(initial_pieces, continuation_pieces)
    assert [counter.count(word) for word in words] == [
        greedy_count(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(spark, sample_rows, odd_rows):
    initial_pieces, continuation_pieces = parse_pieces(
        Path(resolve_tokenizer_path(WORD_PIECES)).read_bytes(), is_model=True
    )
    pieces = {
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    }
    model = WordPiece({piece: n for n, piece in enumerate(pieces)}, unk_token="[UNK]")

    def expected(text):
        words = WORD.findall(text or "")
        tokens = [token.value for word in words for token in model.tokenize(word)]
        return len(words), len(tokens), tokens.count("[UNK]")

    rows = sample_rows + odd_rows
    counts_df = count_tokens(
        make_corpus(spark, rows), resolve_tokenizer_path(WORD_PIECES)
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"),
        [(n, *expected(text)) for n, text in rows],
    )


def test_accepts_plain_text_vocabulary_file(spark, tmp_path):
    vocab_path = tmp_path / "pieces.txt"
    vocab_path.write_text("un\n##break\n##able\n##a\n,\n")
    docs_df = make_corpus(spark, [(1, "unbreakable, able"), (2, "un" + "a" * 200_000)])
    counts_df = count_tokens(docs_df, str(vocab_path)).select(
        "doc_id", "n_words", "n_tokens", "n_unknown", "`a.b`"
    )
    assert_same_rows(counts_df, [(1, 3, 5, 1, "extra"), (2, 1, 200_001, 0, "extra")])


def test_empty_corpus_returns_no_counts(spark):
    assert (
        count_tokens(
            make_corpus(spark, []), resolve_tokenizer_path(WORD_PIECES)
        ).collect()
        == []
    )
