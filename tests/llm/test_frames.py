"""Tests that the helpers shared by the corpus operators use bounded memory."""

from trayline.llm.frames import cache_short_texts


def test_caches_only_short_texts():
    calls, long_text = [], "漢字" * 1000
    cached_fn = cache_short_texts(calls.append, entries=8)
    for text in ["word", long_text] * 2:
        cached_fn(text)
    assert calls == ["word", long_text, long_text]
