"""Exact pairwise comparison within large groups, using tiles of bounded size.

Each group is split into blocks, and a pair of blocks forms a tile that one task processes in
memory. Tasks emit counts or a spanning forest, so pairs are never materialized as rows. Members
marked `settled` need no comparison with each other (a large cluster of near-duplicates, for
example). Their blocks are never paired together, so their cost stays linear in their number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.llm.joins import with_group_aggregates


def assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add `block`, `n_open` and `n_blocks` to members with a `grp`, `id`, `size` and `settled`.

    Blocks numbered `n_open` and above hold the settled members. If there are too few to fill a
    block, they share the blocks of the unsettled members.
    """
    size_aggs = "sum(size) AS total", "sum(IF(settled, size, 0)) AS mass"
    block_sql = """IF(settled AND n_blocks > n_open,
        n_open + pmod(xxhash64(id), n_blocks - n_open), pmod(xxhash64(id), n_open))"""
    return (
        with_group_aggregates(members, "grp", *size_aggs)
        .withColumn("mass", expr(f"IF(mass >= {block_size}, mass, 0)"))
        .withColumn("n_open", expr(f"int(ceil((total - mass) / {block_size}))"))
        .withColumn("n_blocks", expr(f"n_open + int(ceil(mass / {block_size}))"))
        .withColumn("block", expr(f"int({block_sql})"))
        .drop("total", "mass")
    )


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every `tile` of its block, then partition and sort by tile.

    `partner` is the tile's other block. For diagonal tiles it equals the member's own block.
    """
    partner_block = expr(
        "explode(sequence(0, IF(block < n_open, n_blocks, n_open) - 1))"
    )
    tile_id = expr("xxhash64(grp, least(block, partner), greatest(block, partner))")
    return (
        members.filter("n_open > 0")
        .withColumn("partner", partner_block)
        .withColumn("tile", tile_id)
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
