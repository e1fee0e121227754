"""Shared models reach workers that don't have this package."""

from __future__ import annotations

import os
import subprocess
import sys

import pyspark

from eventlens.llm import language_id, language_model

READ = """
import sys
sys.path.append(sys.argv[1])
from pyspark import cloudpickle
for size in map(int, sys.argv[2:]):
    thing = cloudpickle.loads(sys.stdin.buffer.read(size))
    print(type(thing).__name__, getattr(thing, "languages", None))
try:
    import eventlens
except ModuleNotFoundError:
    print("alone")
"""


def test_models_are_sent_with_their_classes(spark, monkeypatch, tmp_path):
    sent = []
    context = type(spark.sparkContext)
    plain = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: sent.append(value) or plain(self, value))
    docs = spark.createDataFrame([(1, "a few words", "en"), (2, "des mots", "fr")], "doc_id long, text string, lang string")
    model = language_id.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert language_id.identify_languages(docs, model).count() == 2
    assert language_model.score_documents(docs.select("doc_id", "text"), docs).count() == 2
    sent = [x for x in sent if isinstance(x, bytes)]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    place = os.path.dirname(os.path.dirname(pyspark.__file__))
    out = subprocess.run([sys.executable, "-c", READ, place, *(str(len(x)) for x in sent)], input=b"".join(sent), capture_output=True, env=env, cwd=tmp_path, check=True)
    assert out.stdout.decode().splitlines() == ["LanguageModel ['en', 'fr']", "CorpusModel None", "alone"]
