"""A split-block Bloom filter stored as a table so that it can scale beyond a single machine.

Each row holds one 256-bit block. A key hashes to one block and sets two bits in each of its four
words, so building is a grouped ``bit_or`` and probing is an equi-join. At 16 keys per block, the
filter takes 2.5 bytes per key, including block indexes, and has a false positive rate of about
0.15%.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ordermill.schemas import INTEGER

_KEYS_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")

# ``blocks`` is the total block count. It is constant across rows, so its storage cost is negligible.
FILTER_COLUMNS = dict.fromkeys(["blocks", "block", *_WORDS], INTEGER)


def build_filter(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, sized for ``row_count`` keys."""
    num_blocks = row_count // _KEYS_PER_BLOCK + 1
    word_aggs = [
        expr(f"bit_or({mask}) AS {word}") for word, mask in _bit_masks(key).items()
    ]
    blocks = df.groupBy(expr(f"{_block_index(key, num_blocks)} AS block")).agg(
        *word_aggs
    )
    return blocks.select(lit(num_blocks).cast(INTEGER).alias("blocks"), "*")


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the key is definitely not in the filter."""
    first_row = bloom_filter.select("blocks").first()
    num_blocks = first_row["blocks"] if first_row else 1
    all_bits_set = " AND ".join(
        f"(~{word} & ({mask})) <=> 0" for word, mask in _bit_masks(key).items()
    )
    return (
        df.withColumn("block", expr(_block_index(key, num_blocks)))
        .join(bloom_filter, "block", "left")
        .selectExpr(*df.columns, f"{all_bits_set} AS {output_col}")
    )


def _block_index(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {num_blocks})"


def _bit_masks(key: str) -> dict[str, str]:
    """Return the SQL for each word's bit mask, using successive six-bit chunks of the key's hash."""

    def bit_expr(chunk: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64({key}, 'bits'), {6 * chunk}) & 63))"
        )

    return {
        word: f"{bit_expr(2 * i)} | {bit_expr(2 * i + 1)}"
        for i, word in enumerate(_WORDS)
    }
