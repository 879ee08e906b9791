"""Objects sent to executors open where this package can't be imported."""

import subprocess
import sys

from pyspark import cloudpickle

from tripwire.llm import decontaminate, pages
from tripwire.llm.batches import Shared


def test_shared_objects_need_no_package(spark, tmp_path):
    for i, value in enumerate((decontaminate.Passages(["x"], ["some words"]), pages.fit(pages.invented_pages()))):
        shared = Shared(spark, value)
        (tmp_path / str(i)).write_bytes(cloudpickle.dumps(lambda shared=shared.packed.value: __import__("pickle").loads(shared)))
        code = f"import pickle; print(type(pickle.load(open({str(tmp_path / str(i))!r}, 'rb'))()).__name__)"
        done = subprocess.run([sys.executable, "-I", "-c", code], cwd="/", capture_output=True, text=True)
        assert done.stdout.strip() == type(value).__name__, done.stderr
