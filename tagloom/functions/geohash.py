"""Geohash encoding and decoding with native Spark expressions.

A geohash identifies a cell in a regular grid. It interleaves the bits of the cell's column index (from the
west) and row index (from the south), encoding five bits per character.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, rlike

# The standard geohash base-32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_LENGTH = 12
CELL_LENGTH = 8
GRID_BITS = CELL_LENGTH * 5 // 2
GRID_SIZE = 2**GRID_BITS

_MAX_GRID_BITS = MAX_LENGTH * 5 // 2
_BASE_32_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def _interleave_zeros(value: int) -> int:
    """Insert a zero bit between each pair of adjacent bits."""
    return int(f"{value:b}", 4)


# Character lookup table indexed by 4 * i + j, where i is three bits of one axis and j is two bits of the other.
_CHARACTERS = "".join(
    ALPHABET[_interleave_zeros(i) + 2 * _interleave_zeros(j)]
    for i in range(8)
    for j in range(4)
)


def _grid_position_sql(degrees: str, max_degrees: int) -> str:
    """Build SQL for a coordinate's index on the finest grid. Dividing before offsetting keeps boundaries exact."""
    half_size = 2 ** (_MAX_GRID_BITS - 1)
    return f"(least(floor({degrees} / {max_degrees / half_size!r}D), {half_size - 1}) + {half_size})"


def _encode_geohash_sql(
    grid_column: str, grid_row: str, num_bits: int, length: int
) -> str:
    """Build SQL for the first ``length`` geohash characters of a grid column and row of ``num_bits`` bits each."""
    leading = grid_column
    leading_bits = num_bits
    trailing = grid_row
    trailing_bits = num_bits
    char_exprs = []
    for _ in range(length):
        three_bits = f"(shiftright({leading}, {leading_bits - 3}) & 7)"
        two_bits = f"(shiftright({trailing}, {trailing_bits - 2}) & 3)"
        # Use a binary literal: indexing bytes takes constant time, whereas a string is scanned from the start.
        char_exprs.append(
            f"substring(X'{_CHARACTERS.encode().hex()}', int({three_bits} * 4 + {two_bits} + 1), 1)"
        )
        leading, leading_bits, trailing, trailing_bits = (
            trailing,
            trailing_bits - 2,
            leading,
            leading_bits - 3,
        )
    # Make the result non-nullable so Spark doesn't evaluate it again for the null check before a join.
    return f"coalesce(string(concat({', '.join(char_exprs)})), '')"


def _valid_coordinates_sql(longitude: str, latitude: str) -> str:
    return f"abs({longitude}) <= 180 AND abs({latitude}) <= 90"


def with_geohash(
    rows: DataFrame,
    longitude: str = "longitude",
    latitude: str = "latitude",
    length: int = CELL_LENGTH,
) -> DataFrame:
    """Add a ``geohash`` column, which is null if either coordinate is null, NaN or out of range.

    A point on a cell boundary belongs to the eastern or northern cell, except at 180 and 90 degrees.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"a geohash has 1 to {MAX_LENGTH} characters, not {length}")
    # Project the grid positions as temporary columns so they are computed once, not once per character.
    grid_column = _grid_position_sql(longitude, 180)
    grid_row = _grid_position_sql(latitude, 90)
    geohash_sql = _encode_geohash_sql("_column", "_row", _MAX_GRID_BITS, length)
    return (
        rows.selectExpr("*", f"{grid_column} AS _column", f"{grid_row} AS _row")
        .withColumn(
            "geohash",
            expr(
                f"if({_valid_coordinates_sql(longitude, latitude)}, {geohash_sql}, NULL)"
            ),
        )
        .drop("_column", "_row")
    )


def register_geohash(spark: SparkSession) -> None:
    """Register the SQL function ``geohash(longitude, latitude[, characters])``. Lengths outside 1-12 yield null."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION spell_geohash(grid_column BIGINT, grid_row BIGINT) RETURNS STRING
        RETURN {_encode_geohash_sql("grid_column", "grid_row", _MAX_GRID_BITS, MAX_LENGTH)}
    """)
    geohash_sql = f"spell_geohash({_grid_position_sql('longitude', 180)}, {_grid_position_sql('latitude', 90)})"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            geohash(longitude DOUBLE, latitude DOUBLE, characters INT DEFAULT {CELL_LENGTH})
        RETURNS STRING
        RETURN if(
            {_valid_coordinates_sql("longitude", "latitude")} AND characters >= 1 AND characters <= {MAX_LENGTH},
            left({geohash_sql}, characters),
            NULL)
    """)


def is_valid_cell(cell_col: str) -> Column:
    """Check whether a value is a valid lowercase geohash of ``CELL_LENGTH`` characters."""
    return rlike(cell_col, lit(rf"\A[{ALPHABET}]{{{CELL_LENGTH}}}\z"))


def grid_position(cell_col: str) -> tuple[Column, Column]:
    """Decode a valid geohash cell into its ``grid_column`` and ``grid_row``."""
    bits = f"lpad(conv(translate({cell_col}, '{ALPHABET}', '{_BASE_32_DIGITS}'), 32, 2), {2 * GRID_BITS}, '0')"
    return (
        expr(
            f"bigint(conv(regexp_replace({bits}, '(.).', '$1'), 2, 10)) AS grid_column"
        ),
        expr(f"bigint(conv(regexp_replace({bits}, '.(.)', '$1'), 2, 10)) AS grid_row"),
    )


def cell_at(grid_column: str, grid_row: str) -> Column:
    """Return the geohash at a grid position. Columns wrap at the antimeridian; rows beyond a pole yield null."""
    geohash_sql = _encode_geohash_sql(
        f"pmod({grid_column}, {GRID_SIZE})", grid_row, GRID_BITS, CELL_LENGTH
    )
    return expr(
        f"if({grid_row} >= 0 AND {grid_row} < {GRID_SIZE}, {geohash_sql}, NULL)"
    )
