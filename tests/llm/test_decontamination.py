import re
from unittest.mock import Mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, collect_multiset, generate_text, read_rows
from veilspan.llm import decontamination, queries
from veilspan.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    edit_distances,
    find_leaks,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_edit_distances(pattern, symbols, anywhere=True):
    """Return the last row of the standard edit distance dynamic programming table."""
    row = [0 if anywhere else n for n in range(len(symbols) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(symbols):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[1:]


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
@settings(deadline=None, database=None)
def test_bit_parallel_distances_match_brute_force(pattern, symbols):
    assert list(edit_distances(pattern, symbols)) == brute_force_edit_distances(
        pattern, symbols
    )


@given(
    st.lists(st.text("ab", min_size=1, max_size=14), max_size=4),
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=5),
    st.sampled_from([0, 0.2, 0.5]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_piece_index_finds_all_matches_within_max_edit_distance(items, texts, rate):
    spaced_items = pa.array([" ".join(item) for item in items], pa.string())
    index = PieceIndex(
        pa.table({"item_id": range(len(items)), "text": spaced_items}),
        rate,
        min_words=1,
    )
    for text, leaks in zip(
        texts, index.search(pa.array([" ".join(text) for text in texts]))
    ):
        min_distances = [
            min(brute_force_edit_distances(item, text), default=99) for item in items
        ]
        expected = {
            n: d for n, d in enumerate(min_distances) if d <= int(rate * len(items[n]))
        }
        assert {n: distance for n, distance, *_ in leaks} == expected
        for n, distance, start, end in leaks:
            assert (
                brute_force_edit_distances(items[n], text[start:end], anywhere=False)[
                    -1
                ]
                == distance
            )


def test_shared_prefix_does_not_trigger_verification_of_every_item(monkeypatch):
    prefix = "which of the following is true"
    items = [
        f"{prefix} {' '.join(f'word{n}x{k}' for k in range(24))}" for n in range(500)
    ]
    index = PieceIndex(
        pa.table({"item_id": range(500), "text": items}), 0.2, min_words=5
    )
    closest_spy = Mock(wraps=decontamination._closest)
    monkeypatch.setattr(decontamination, "_closest", closest_spy)
    monkeypatch.setattr(decontamination, "_BATCH_SIZE", 100)
    texts = [f"{prefix} {generate_text(n, 40)}" for n in range(5)] + [
        f"{prefix} {items[7]}"
    ]
    assert index.search(pa.array(texts)) == [[]] * 5 + [[(7, 0, 6, 36)]]
    assert closest_spy.call_count == 1


def test_edited_items_are_found_in_any_block(frame):
    items = [(n, generate_text(n, 30)) for n in range(4)]
    words = items[2][1].split()
    lightly_edited = [word if n % 6 else "changed" for n, word in enumerate(words, 3)]
    heavily_edited = [word if n % 3 else "changed" for n, word in enumerate(words)]
    docs = [
        (
            1,
            f"{generate_text(9, 50_000)} «{items[0][1].upper()}»\n{items[1][1].replace(' ', ' | ')}",
        ),
        (2, " ".join(lightly_edited)),
        (3, " ".join(heavily_edited)),
        (4, None),
    ]
    leaks_df = find_leaks(
        frame(docs, DOCS_SCHEMA), frame(items * 2, ITEMS_SCHEMA), block_bytes=300
    )
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in leaks_df.collect()} == {
        1: [(0, 0, 50_000, 50_030), (1, 0, 50_030, 50_060)],
        2: [(2, 5, 0, 30)],
        3: [],
        4: [],
    }


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir, texts
):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [normalize(row["text"] or "") for row in read_rows(corpus_dir, "benchmark")]
    items = [item for item in items if len(item.split()) >= 5]
    expected_ids = {
        n for n, text in texts if any(map(normalize(text).__contains__, items))
    }
    rows = queries.benchmark_leaks(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
    )


def test_empty_benchmark_drops_no_documents(frame):
    docs_df = frame([(1, generate_text(1, 20)), (None, None)], DOCS_SCHEMA)
    assert collect_multiset(
        drop_contaminated(docs_df, frame([], ITEMS_SCHEMA))
    ) == collect_multiset(docs_df)


# These benchmark questions and their edited variants are synthetic test data.
CHINESE = "小明每天早上骑自行车去学校，路上一共要经过几座桥"
JAPANESE = "次の文章を読んで正しい答えを一つ選びなさい"
COMPOUNDS = "Hochwasserschutzanlagen benötigen Wartungsverträge"


def collect_leaks(frame, texts, items):
    leaks_df = find_leaks(
        frame(list(enumerate(texts)), DOCS_SCHEMA),
        frame(list(enumerate(items)), ITEMS_SCHEMA),
    )
    return [list(map(tuple, row.leaks)) for row in leaks_df.orderBy("doc_id").collect()]


def test_items_with_few_words_use_character_search(frame):
    expected = {
        f"see also 请问{CHINESE}呢 and so on": [(0, 0, 2, 4)],
        CHINESE.replace("小明", "小红").replace("，", "！「"): [(0, 1, 0, 1)],
        f"😀 問題：{JAPANESE[:9]}\n{JAPANESE[9:]}。": [(1, 0, 1, 3)],
        f"Alle {COMPOUNDS.upper()}!": [(2, 0, 1, 4)],
        CHINESE[:12]: [],
        CHINESE[12:]: [],
        "": [],
        None: [],
    }
    assert collect_leaks(frame, expected, [CHINESE, JAPANESE, COMPOUNDS]) == list(
        expected.values()
    )


def test_multi_clause_item_matches_once_even_when_embedded(frame):
    item = "甲有三个苹果，乙有五个，丙有两个，丁没有，一共有几个"
    assert (
        collect_leaks(frame, [item, f"已知{item}苹果"], [item]) == [[(0, 0, 0, 5)]] * 2
    )


def test_logs_count_of_items_too_short_to_search(frame, caplog):
    items = [None, "", "of the", "你好", CHINESE, generate_text(1, 20)]
    docs_df = frame([(1, "one of the 你好")], DOCS_SCHEMA)
    leaks_df = find_leaks(
        docs_df, frame(list(enumerate(items)) * 2, ITEMS_SCHEMA), block_bytes=100
    )
    assert leaks_df.first().leaks == []
    assert "4 of 6 benchmark items are too short" in caplog.text


@given(
    st.lists(st.text("山𠮷é", min_size=1, max_size=14), min_size=1, max_size=4),
    st.lists(st.text("山𠮷éa ？", max_size=40), min_size=1, max_size=5),
    st.sampled_from([0, 0.2, 0.5]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_character_search_finds_all_matches_within_max_edit_distance(
    items, texts, rate
):
    table = pa.table({"item_id": range(len(items)), "text": items})
    index = decontamination.ItemIndex(table, rate, min_words=5, min_characters=1)
    for text, leaks in zip(texts, index.search(pa.array(texts)), strict=True):
        words = [word.replace("？", "") for word in text.split()]
        min_distances = [
            min(brute_force_edit_distances(item, "".join(words)), default=99)
            for item in items
        ]
        expected = {
            n: d for n, d in enumerate(min_distances) if d <= int(rate * len(items[n]))
        }
        assert {n: distance for n, distance, *_ in leaks} == expected
        for n, distance, start, end in leaks:
            assert (
                min(brute_force_edit_distances(items[n], "".join(words[start:end])))
                == distance
            )
