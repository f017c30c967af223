"""Document operators on workers that cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import numpy as np
from cohortlab.llm.byte_passages import remove_repeated_strings
from cohortlab.llm.merkle import prove_records
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.periodic_runs import collapse_repetition
from cohortlab.llm.quality import N_FEATURES, QualityModel, score_quality
from cohortlab.llm.token_counts import count_tokens
from cohortlab.session import build_session

spark = build_session("local[2]", 2)


def importable(rows):
    try:
        import cohortlab
        yield True
    except ModuleNotFoundError:
        yield False


assert spark.sparkContext.parallelize([1], 1).mapPartitions(importable).collect() == [False]
docs = spark.createDataFrame([(1, "some words and some more"), (2, "a b " * 20)], "doc_id long, text string")
assert count_tokens(docs, f"{sys.argv[2]}/word_bpe_49k.json").where("n_tokens > 0").count() == 2
assert pack_documents(docs, f"{sys.argv[2]}/byte_bpe_50k.json", capacity_bits=10, end_id=0).count() > 1
assert score_quality(docs, QualityModel(np.zeros(N_FEATURES), 0.0)).where("quality_score = 0.5").count() == 2
assert collapse_repetition(docs).where("size(runs) = 1").count() == 1
assert remove_repeated_strings(docs).count() == 2
leaves = docs.selectExpr("doc_id", "'g' as g", "sha2(text, 256) as leaf", "sha2(text, 256) as claimed")
assert prove_records(leaves, "g", "doc_id").where("verified").count() == 2
spark.stop()
"""


def test_operators_run_where_the_package_is_not_installed(tmp_path):
    root = Path(__file__).resolve().parents[2]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if Path(p or ".").resolve() != root)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(root), os.environ["TOKENIZER_DIR"]], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
