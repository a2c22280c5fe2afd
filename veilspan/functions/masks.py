"""Sets of small integers represented as ``bigint`` bitmasks.

The minutes of one clock hour fit into one mask. Union is then ``bit_or`` and cardinality is
``bit_count``, so overlapping and duplicate sessions merge into a fixed-size value before a shuffle.
Masks use bits 0 to 59 only and are never negative.
"""

MASK_BITS = 60


def range_mask(first: str, last: str, block: str) -> str:
    """Return the bitmask of ``[first, last]`` within block number ``block``. They must overlap."""
    low = f"int(greatest({first} - {MASK_BITS} * {block}, 0))"
    high = f"int(least({last} - {MASK_BITS} * {block}, {MASK_BITS - 1}))"
    return f"(shiftleft(2L, {high}) - shiftleft(1L, {low}))"


def lowest_bit(mask: str) -> str:
    """Return the position of the lowest set bit of a positive number."""
    return f"bit_count((({mask}) & -({mask})) - 1)"


def highest_bit(mask: str) -> str:
    """Return the position of the highest set bit, ``floor(log2(mask))``, or 0 if the mask is 0."""
    return f"(length(bin({mask})) - 1)"


def bit_runs(mask: str) -> str:
    """Return the runs of set bits in a non-empty mask as an array of ``(low, high)`` positions."""
    starts = f"({mask} & ~shiftleft({mask}, 1))"
    ends = f"({mask} & ~shiftright({mask}, 1))"
    positions = f"sequence(0, {MASK_BITS - 1})"
    return f"""
        IF(bit_count({starts}) = 1,
           array(struct({lowest_bit(mask)} AS low, {highest_bit(mask)} AS high)),
           zip_with(filter({positions}, i -> bit_get({starts}, i) = 1),
                    filter({positions}, i -> bit_get({ends}, i) = 1),
                    (low, high) -> named_struct('low', low, 'high', high)))"""
