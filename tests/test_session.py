"""How tables are laid out for repeated fits."""

from staylens.session import sized


def test_fits_use_all_cores_on_larger_tables(spark):
    cores = spark.sparkContext.defaultParallelism
    large, small = (sized(spark.range(0, rows, 1, 4 * cores)) for rows in (5_000 * cores, 3_000))
    assert large.rdd.getNumPartitions() == cores
    assert small.rdd.getNumPartitions() == 1
    assert (large.count(), small.count()) == (5_000 * cores, 3_000)
