"""Edge-case rows and test helpers. All texts, addresses and numbers are synthetic."""

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed, n_words, vocabulary=50_000):
    """Generate sentences of random words. Different seeds are unlikely to share a phrase."""
    rng = random.Random(seed)
    letters = str.maketrans("0123456789", "aeioubdlmn")
    words = [
        str(1000 + rng.randrange(vocabulary)).translate(letters) for _ in range(n_words)
    ]
    return " ".join(word + "." * (n % 12 == 11) for n, word in enumerate(words))


_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a b c d e",
    "a b c d e a b c d e",
    "x " * 40,
    "same line\n\nsame line\n \n \nsame line\r\nother\nother",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ 東京 😀😀 no\xa0break \x1c\x85 nul\0byte",
    "it's I'LL we've 'd ''s  's\n'll <|endoftext|>   trailing   ",
    "CC BY cc-by\nCc_By-SA 4.0; MIT license, mit licenses, émit license, Apache\tLicense",
    "a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 256.1.1.1 0000001.2.3.4 4111 1111 1111 1111 +49 (30) 1234567",
    "w" * 100_000,
    "7" * 20_000 + " " + "z" * 20_000 + " @",
    " " * 70_000 + "é" * 40_000 + "'ll",
    generate_text(1, 60_000),
]
EDGE_CASE_DOCUMENTS = [
    *enumerate(_EDGE_CASE_TEXTS, 5000),
    (5015, _EDGE_CASE_TEXTS[15]),
    (-7, generate_text(2, 80)),
    (2**62, generate_text(2, 80)),
    (None, generate_text(3, 80)),
]

EDGE_CASE_PAGES = [
    (5000, None, None),
    (5001, "", ""),
    (5002, "no scheme/example.org/es/", "<p>twin</p>"),
    (5003, "HTTP://Sub.EXAMPLE.org/es/É?x=://y#z", "<p>twin</p>"),
    (5004, "http://example.org", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (5005, "http://example.org?/es/", "😀\0"),
    (5006, "http://notexample.org/es/\r\nInjected: yes", "x" * 3_000_000),
    (5007, "http://example.org:8080/en/12", "<p>twin</p>"),
    (5008, "ftp://" + "a." * 5000 + "com/de/" + "b" * 10_000, "long"),
    (5009, "://com/fr/", "short"),
    (5010, "http://example.org/en/12", "first"),
    (5011, "https://example.org/en/12#again", "second"),
    (None, "http://example.net/nameless", "<p>twin</p>"),
]


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text):
    return text.encode().lower().decode()


def fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
