import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tilegrid.llm.texts import WordCache


@given(st.lists(st.lists(st.text("abc", max_size=2), unique=True)), st.integers(0, 20))
def test_word_cache_returns_correct_values_and_recomputes_only_when_full(
    batches, capacity
):
    computed = []

    def to_uppercase(words):
        computed.extend(words)
        return pa.array([word.upper() for word in words], pa.string())

    cache = WordCache(to_uppercase, capacity)
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]
    assert len(computed) == len(set(computed)) or len(set(computed)) > capacity
