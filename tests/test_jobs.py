"""Command-line jobs over made-up CSV folders: outputs, ordering, failure modes."""

import glob
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Made-up arrival files: a quoted comma, a bad count, a CRLF line, a blank line.
FILE_A = ['"North","Avalon","S1","Air",2001,"May",10', '"North","Avalon","S1","Land",2001,"June",7',
          '"South","Brill, East","S1","River",2001,"May",22', ""]
FILE_B = ['"West","Eld","S2","Sea",2001,"May",2000000000\r', '"West","Eld","S2","Sea",2002,"May",2000000000',
          '"North","Avalon","S1","Sea",2001,"June",NA']


def write_folder(root):
    os.makedirs(f"{root}/in/sub", exist_ok=True)
    with open(f"{root}/in/a.csv", "w", newline="") as f:
        f.write("\n".join(FILE_A) + "\n")
    with open(f"{root}/in/sub/b.csv", "w", newline="") as f:
        f.write("\n".join(FILE_B))


def run(*args):
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-m", "tally.jobs", *args], env=env, capture_output=True, text=True, timeout=600)


def read_lines(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/part-*")):
        out.extend(open(p, encoding="utf-8").read().splitlines())
    return out


def test_by_mode_job_writes_sorted_text_and_refuses_existing_output(scratch):
    write_folder(scratch)
    done = run("arrivals-by-mode", f"{scratch}/in", f"{scratch}/out")
    assert done.returncode == 0, done.stderr[-2000:]
    assert read_lines(f"{scratch}/out") == [
        "Avalon\t7 0 10 0",
        "Brill, East\t0 0 0 22",
        "Eld\t0 4000000000 0 0",
    ]
    again = run("arrivals-by-mode", f"{scratch}/in", f"{scratch}/out")
    assert again.returncode == 1


def test_ranking_and_strict_report(scratch):
    write_folder(scratch)
    assert run("arrivals-ranking", f"{scratch}/in", f"{scratch}/rank").returncode == 0
    assert read_lines(f"{scratch}/rank") == ["Eld\t4000000000", "Brill, East\t22", "Avalon\t17"]
    failed = run("arrivals-report", f"{scratch}/in", f"{scratch}/report")
    assert failed.returncode == 1
    assert "invalid count" in failed.stderr
    assert not os.path.exists(f"{scratch}/report")


def test_parse_job_keeps_every_record_and_quarantines_bad_ones(scratch):
    write_folder(scratch)
    done = run("parse-arrivals", f"{scratch}/in", f"{scratch}/rec", f"{scratch}/bad")
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq

    records = pq.read_table(f"{scratch}/rec").to_pylist()
    bad = pq.read_table(f"{scratch}/bad").to_pylist()
    assert len(records) == 6
    assert sorted(r["reason"] for r in bad) == ["count"]
