"""Work folder and output namespaces."""

from tallyframe.session import output_path, work_dir


def test_outputs_of_different_inputs_never_share_a_folder(spark):
    a = output_path(spark, "shop", "orders_reconciled", "/data/one")
    b = output_path(spark, "shop", "orders_reconciled", "/data/two")
    again = output_path(spark, "shop", "orders_reconciled", "/data/one/")
    assert a != b
    assert a.startswith(work_dir(spark))
    assert output_path(spark, "shop", "orders_reconciled", "/data/one") == a
    assert again == a  # a trailing slash names the same input
