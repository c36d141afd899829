"""Test that task code can be deserialized on executors without keeperbook installed."""

import subprocess
import sys
from importlib import import_module
from pkgutil import iter_modules

from pyspark import cloudpickle

import keeperbook.llm
from keeperbook.llm import main_text, secret_scan

NO_LIBRARY_SCRIPT = """
import pickle, sys
sys.modules["keeperbook"] = None
content_blocks, find_spans = pickle.load(sys.stdin.buffer)
assert content_blocks("<div class=ad>Buy.</div><p>Text.") == [("Buy.", False), ("Text.", True)]
assert len(find_spans("0" * 32)) == 1
"""


def test_pickled_text_helpers_run_without_library():
    pickled = cloudpickle.dumps((main_text.content_blocks, secret_scan.find_spans))
    subprocess.run([sys.executable, "-c", NO_LIBRARY_SCRIPT], input=pickled, check=True)


def test_no_function_uses_cache_wrapper_pickled_by_reference():
    for module in iter_modules(keeperbook.llm.__path__, "keeperbook.llm."):
        members = vars(import_module(module.name)).items()
        assert [
            name for name, value in members if hasattr(type(value), "cache_info")
        ] == []
