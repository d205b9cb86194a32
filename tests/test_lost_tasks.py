"""Test that retrying tasks after a mid-task failure does not drop or duplicate rows."""

from pyspark import TaskContext

from shopstrata.days import ALL_DAYS
from shopstrata.dimensions import user_history
from shopstrata.facts.interactions import cart_adds
from shopstrata.facts.traffic import page_views
from shopstrata.sinks.files import Folder
from shopstrata.sources.archive import Archive
from shopstrata.warehouse import Warehouse
from tests.support import assert_same_rows, run_reference_sql


def test_all_table_types_match_reference_after_task_retries(
    folder, shop_dir, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    def read_with_injected_failure(*args):
        df = original_read(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    original_read = Archive._read
    tables = (page_views, cart_adds, user_history)
    monkeypatch.setattr(Archive, "_read", read_with_injected_failure)
    warehouse = Warehouse(folder, Archive(Folder(folder.spark, shop_dir)))
    warehouse.build(tables, ALL_DAYS)
    for table in tables:
        assert_same_rows(
            warehouse.published(table).toArrow(),
            run_reference_sql(table.name, shop_dir),
        )
