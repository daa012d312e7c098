"""The paged message API source with a stub transport (no server is contacted)."""

import json

import pytest

CALLS = []


def stub_get(url, amount, timeout, index):
    """Made-up replies: request i returns i+1 messages, one with wrong JSON types."""
    if url.endswith("/fail"):
        raise OSError("HTTP Error 503: Service Unavailable")
    msgs = [{"vin": f"V{index}", "year": 2020, "velocity": 10 + k, "latitude": 1, "wipersState": True,
             "firmware": "x"} for k in range(index + 1)]
    msgs[0].update({"velocity": "fast", "year": 2020.5, "wipersState": "yes", "Vin": "lower"})
    return json.dumps(msgs[:amount])


def counting_get(url, amount, timeout, index):
    """Made-up replies of a random size on every call, like an API without a cursor."""
    import random

    msgs = [{"vin": f"R{index}-{k}", "timestamp": random.randrange(10**12, 2 * 10**12)} for k in range(random.randrange(1, 400))]
    return json.dumps(msgs)


def test_command_line_fills_bronze_from_the_api(spark, tmp_path, capsys, monkeypatch):
    from fleetlake import __main__ as command
    from fleetlake.plans import lake

    monkeypatch.setattr(command, "build_session", lambda master: spark)
    api = ["--api", "http://api", "--total", "2500", "--transport", "tests.test_http_source:stub_get"]
    command.main(["--lake", str(tmp_path), *api, "--skip-silver", "--skip-gold"])
    assert capsys.readouterr().out == "bronze: 6\n"
    assert lake.read_bronze(spark, lake.LakePaths(str(tmp_path))).count() == 6
    for wrong in (["--hour", "3", "--skip-bronze"], []):
        with pytest.raises(SystemExit):
            command.main(["--lake", str(tmp_path), *wrong])
