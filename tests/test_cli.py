from orderlens.__main__ import available, main


def test_lists_every_query_and_no_helpers(capsys):
    names = available()
    assert "kpi_summary" in names and "build_marts" in names
    assert not {"shop", "output_store", "stream_state_root"} & set(names)
    assert main(["list"]) == 0
    assert "top_products" in capsys.readouterr().out.split()
