"""The command line loads an export and writes the requested tables."""

from __future__ import annotations

import os

from tillscope.__main__ import main, parse_args


def test_cli_run_all_from_csv(scratch, capsys, spark):
    path = os.path.join(scratch, "export.csv")
    # A made-up two-line export.
    with open(path, "w") as f:
        f.write("Store,SKU,Qty,Sales,RRP,Vendor,Sale Date,Sub_Dept,Section\n")
        f.write("A,1,2,20,10,Corvane Foods,2024-03-05,OILS,COOKING\n")
        f.write("A,2,1,9,10,Other Co,2024-03-05,OILS,COOKING\n")
    out = os.path.join(scratch, "kpis")
    main(["run-all", "--lines", path, "--out", out, "--focal", "corvane"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed == {
        "data_quality_store": "1",
        "data_quality_supplier": "2",
        "promo_summary": "2",
        "price_index": "1",
        "price_index_rollup": "1",
    }
    assert os.path.isdir(os.path.join(out, "price_index"))


def test_cli_requires_focal_for_pricing():
    try:
        parse_args(["pricing", "--lines", "x.csv", "--out", "o"])
    except SystemExit as exc:
        assert exc.code == 2
    else:
        raise AssertionError("pricing without --focal must be refused")
