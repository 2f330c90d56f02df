"""Models that follow a stream of files, against NumPy on the points themselves."""

import numpy as np
import pytest

from halyard.session import scratch_path
from halyard.streaming.model_stream import follow_models


def made_lines():
    """Made-up files of three data sets: an ordinary one, one whose features depend on each other at first, and one with odd names."""
    rng, rows = np.random.default_rng(4), []
    for name, width in (("plain", 3), ("twins", 2), ('a "b", é', 1)):
        for f in range(6):
            for k in range(int(rng.integers(1, 7))):
                x = rng.normal(size=width).round(3)
                if name == "twins" and f < 4:
                    x[1] = 2 * x[0]
                y = round(float(x.sum() * 3 + rng.normal()), 3)
                rows.append((len(rows), name, f'file "{f}",é', k, f"{y},{' '.join(map(str, x))}"))
    rows.append((len(rows), "plain", 'file "2",é', 99, "no point"))
    return rows + rows[:5]


def expected(rows):
    points = {}
    for _, dataset, file, _, line in sorted(set(rows)):
        if "," in line:
            y, xs = line.split(",")
            points.setdefault(dataset, {}).setdefault(file, []).append([float(y), *map(float, xs.split())])
    for dataset, files in points.items():
        before = np.zeros((0, len(next(iter(files.values()))[0])))
        for file in sorted(files):
            own, errors = np.array(files[file]), (None, None)
            x, y = before[:, 1:], before[:, 0]
            if len(x) >= 2 * x.shape[1] and np.linalg.matrix_rank(x) == x.shape[1]:
                w = np.linalg.lstsq(x, y, rcond=None)[0]
                errors = np.mean((x @ w - y) ** 2), np.mean((own[:, 1:] @ w - own[:, 0]) ** 2)
            yield (dataset, file), (len(before), len(own), *errors)
            before = np.concatenate([before, own])


def test_models_equal_plain_least_squares_however_files_arrive(spark):
    rows = made_lines()
    lines = spark.createDataFrame(rows, "line_id long, dataset string, file_name string, line_no int, line string")
    want = dict(expected(rows))
    for steps in (1, 4):
        folder = scratch_path(spark, "models-test")
        for _ in range(2 if steps == 4 else 1):  # the second call finds everything done
            found = {(r[0], r[1]): tuple(r)[2:] for r in follow_models(spark, lines, folder, steps).collect()}
            assert found.keys() == want.keys()
            for k in want:
                assert [x is None for x in found[k]] == [x is None for x in want[k]]
                assert [x or 0 for x in found[k]] == pytest.approx([x or 0 for x in want[k]], rel=1e-7, abs=1e-9)
        models = {r["dataset"]: r for r in spark.read.parquet(f"{folder}/models").collect()}
        assert {d: r["n_points"] for d, r in models.items()} == {d: sum(v[1] for k, v in want.items() if k[0] == d) for d, _ in want}
    assert any(v[2] is None and v[0] > 4 for k, v in want.items() if k[0] == "twins")


def test_no_lines(spark):
    empty = spark.createDataFrame([], "line_id long, dataset string, file_name string, line_no int, line string")
    assert follow_models(spark, empty, scratch_path(spark, "models-test")).collect() == []
