import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Turns (id, text) pairs into a documents table with an unrelated column called rank."""
    from blotter.session import ship_package

    ship_package(spark)

    def build(rows, partitions=3):
        table = spark.createDataFrame(
            [(key, text, "en", "s", len(text or ""), 1) for key, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, rank int",
        )
        return table.repartition(partitions)

    return build
