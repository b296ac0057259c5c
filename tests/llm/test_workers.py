"""Every corpus job runs on executors that have no copy of the package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
root, data = sys.argv[1:]
sys.path.insert(0, root)
from pyspark.sql.functions import udf
import corpus_pipeline
from lampworks.llm import (exact_dedup, html_text, language, mixing, packing, pseudonyms, quality, ranked_search, sharding,
                           simhash, spelling, toxicity, urls)
from lampworks.session import build_session
spark = build_session("local[4]", shuffle_partitions=4)

@udf("boolean")
def importable(_):
    import importlib.util
    return importlib.util.find_spec("lampworks") is not None

assert not spark.range(1).select(importable("id")).first()[0]
jobs = [simhash.document_near_copies, html_text.page_texts, quality.document_quality, pseudonyms.document_pseudonyms,
        packing.document_packing, language.document_languages, urls.page_url_verdicts, toxicity.document_toxicity,
        exact_dedup.document_copies, mixing.document_mix, ranked_search.benchmark_matches, sharding.document_shards,
        lambda s, d: spelling.text_spelling_variants(s.read.parquet(f"{d}/documents.parquet")), corpus_pipeline.run]
print("rows", *[job(spark, data).count() for job in jobs])
"""


def test_jobs_run_where_the_package_is_missing(small_dir, tokenizer_dir, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"TOKENIZER_DIR": tokenizer_dir}
    others = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not os.path.isdir(os.path.join(p, "lampworks"))]
    if others:
        env["PYTHONPATH"] = os.pathsep.join(others)
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, small_dir], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    counts = done.stdout.split("rows", 1)[1].split()
    assert len(counts) == 14 and all(int(n) > 0 for n in counts)
