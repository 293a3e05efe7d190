from ratelake.plans import city_totals
from ratelake.plans.curate import CITY_MEANS_ALL_TIME_SQL, curate
from ratelake.session import new_run_dir, read_table
from support import assert_same_rows, data_dir


def test_increments_add_up_to_the_means_over_all_time(spark):
    folder, root = data_dir("sf0.001"), new_run_dir(spark, "city-totals")
    assert city_totals.city_means(spark, root).count() == 0
    rows = read_table(spark, folder, "listing_rows")
    for batch_id in (0, 1, 2, 1):  # batch 1 runs twice
        city_totals.store_city_totals(curate(rows.where(f"row_id % 3 = {batch_id}")), root, batch_id)
    assert_same_rows(city_totals.city_means(spark, root), CITY_MEANS_ALL_TIME_SQL, folder)
