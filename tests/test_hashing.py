import random
import string

from plain_hash import bucket, murmur3
from storyrank.operators.features import EMPTY_TOKEN_BUCKET, term_frequencies


def test_plain_hash_known_values():
    # Published MurmurHash3 x86_32 test vectors.
    assert murmur3(b"", 0) == 0
    assert murmur3(b"", 1) == 0x514E28B7
    assert murmur3(b"\xff\xff\xff\xff", 0) == 0x76293B50
    assert murmur3(b"\x21\x43\x65\x87", 0) & 0xFFFFFFFF == 0xF55B516B
    assert murmur3(b"\x21\x43\x65", 0) & 0xFFFFFFFF == 0x7E4A8634


def test_buckets_match_plain_hash(spark):
    r = random.Random(7)
    alphabet = string.ascii_letters + string.digits + "'éü日😀"
    tokens = ["", "a", "ab", "abc", "abcd"] + ["".join(r.choice(alphabet) for _ in range(r.randint(0, 11))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, text string")
    assert {x.i: (x.bucket, x.tf) for x in term_frequencies(df, ["i"]).collect()} == {i: (bucket(t), 1) for i, t in enumerate(tokens)}
    assert bucket("") == EMPTY_TOKEN_BUCKET
