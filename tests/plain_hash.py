"""MurmurHash3 in plain Python, to check hashed buckets by."""

MASK = 0xFFFFFFFF


def murmur3(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86_32 as a signed number."""
    def mixed(k: int) -> int:
        k = k * 0xCC9E2D51 & MASK
        return (k << 15 | k >> 17) * 0x1B873593 & MASK

    h, whole = seed, len(data) // 4 * 4
    for i in range(0, whole, 4):
        h ^= mixed(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13 | h >> 19) & MASK) * 5 + 0xE6546B64 & MASK
    h ^= mixed(int.from_bytes(data[whole:], "little")) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = (h ^ h >> shift) * factor & MASK
    return h - 2**32 if h >> 31 else h


def bucket(token: str, features: int = 1 << 18) -> int:
    return murmur3(token.encode()) % features
