from revlens.__main__ import main
from revlens.jobs import JOBS


def test_usage_lists_every_job(capsys):
    assert main(["revlens"]) == 2
    assert main(["revlens", "no_such_job"]) == 2
    usage = capsys.readouterr().err
    for name in JOBS:
        assert name in usage
