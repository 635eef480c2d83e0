"""Row samples do not depend on how the files are split."""

from basketry.plans import preparation


def test_same_rows_under_other_splits(spark, data_root):
    folder, setting = f"{data_root}/sf0.01", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    draw = lambda: sorted(map(str, preparation.sample_fraction(spark, folder, 0.1).collect()))
    whole = draw()
    try:
        spark.conf.set(setting, "100k")
        assert draw() == whole
    finally:
        spark.conf.set(setting, before)
    n = preparation.load_purchases_typed(spark, folder).count()
    assert abs(len(whole) - 0.1 * n) < 5 * (0.09 * n) ** 0.5
