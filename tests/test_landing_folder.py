"""Real CSV files in a landing folder: loaded by name, widened, never twice, also as a stream."""

import os

from pyspark.sql import functions as F

from storeledger.sources.landing import RawLanding
from storeledger.sources.landing_files import stage_from_folder, stream_stage_from_folder
from storeledger.streaming.jobs import stream_stage_loads


def _write(folder, entity, name, text):
    os.makedirs(os.path.join(folder, entity), exist_ok=True)
    with open(os.path.join(folder, entity, name), "wb") as fh:
        fh.write(text)


def test_folder_round_trip(spark, small, scratch):
    landing_dir = os.path.join(scratch, "landing")
    # made-up extracts: reordered upper-case header, then a file that adds a column
    _write(landing_dir, "shops", "shops_1.csv", b"SHOP,Shop_ID , platform\nAlpha,901,web\n")
    _write(landing_dir, "shops", "shops_2.csv", b"shop_id,shop,platform,region\n902,Beta,app,north\n")
    landing = RawLanding(spark, small, os.path.join(scratch, "store"))
    stage = stage_from_folder(spark, landing_dir)
    assert sorted(r.entity for r in stage.collect()) == ["shops", "shops"]
    landing.load(stage)
    shops = landing.table("raw_shops")
    new = {r.shop_id: (r.shop, r.platform, r.region) for r in shops.where(F.col("shop_id") > 900).collect()}
    assert new == {901: ("Alpha", "web", None), 902: ("Beta", "app", "north")}
    assert shops.where(F.col("region").isNotNull()).count() == 1
    before = shops.count()
    assert landing.load(stage_from_folder(spark, landing_dir)) == {}
    assert landing.table("raw_shops").count() == before


def test_folder_stream_resumes(spark, small, scratch):
    landing_dir = os.path.join(scratch, "landing")
    _write(landing_dir, "shops", "shops_1.csv", b"shop_id,shop\n911,One\n912,Two\n")
    root = os.path.join(scratch, "run")
    first = stream_stage_loads(spark, small, None, root, source=stream_stage_from_folder(spark, landing_dir))
    assert [r.records_loaded for r in first.collect()] == [2]
    _write(landing_dir, "shops", "shops_2.csv", b"shop_id,shop\n913,Three\n")
    second = stream_stage_loads(spark, small, None, root, source=stream_stage_from_folder(spark, landing_dir))
    assert sorted(r.records_loaded for r in second.collect()) == [1, 2]


def test_staging_views(spark, small):
    from storeledger.jobs.warehouse import register_staging_views

    names = register_staging_views(spark, small)
    assert set(names) == {"stg_customers", "stg_products", "stg_shops", "stg_orders", "stg_order_positions"}
    amount = spark.sql("SELECT position_amount FROM stg_order_positions WHERE quantity IS NOT NULL AND price IS NOT NULL LIMIT 1")
    assert amount.schema["position_amount"].dataType.simpleString() == "decimal(26,4)"
