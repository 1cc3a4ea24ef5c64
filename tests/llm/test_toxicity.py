"""The clause grammar: what each transducer adds, and odd texts."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import toxicity

# Sentences made up for the test, each with the weights that it must gain.
CLAUSES = {
    "what an idiot": ["insult"],
    "idiot , that is what you are , you moron": ["insult", "aimed insult"],
    "i will hurt you , idiot": ["insult", "aimed insult", "threat"],
    "kill some time": [],
    "we beat the record": [],
    "i will kill you": ["threat"],
    "he said you idiot": ["insult", "aimed insult", "reported insult"],
    "an idiot , he said": ["insult", "aimed insult"],
    "that is not stupid": ["insult", "negated insult"],
    "i would never hurt you": ["threat", "negated threat"],
    "she wrote i will kill you": ["threat", "reported threat"],
    "you said no": [],
    "": [],
}


@pytest.mark.parametrize("clause", CLAUSES)
def test_weights_of_clauses(clause):
    names = list(toxicity.WEIGHTS)
    got = toxicity.Grammar().clause(clause.split())
    assert sorted(names[i] for i in got) == sorted(CLAUSES[clause])


def test_long_texts_sum_their_clauses():
    grammar = toxicity.Grammar()
    once = grammar.features("You idiot! Nice weather. I will kill you")
    assert np.array_equal(once, grammar.features("You idiot") + grammar.features("I will kill you"))
    assert np.array_equal(grammar.features("You idiot! Nice weather. I will kill you." * 500), once * 500)
    assert grammar.score(once[None])[0] > 0.5 > grammar.score(grammar.features("")[None])[0]


def test_rare_insults_are_learned_among_many_words(spark):
    """Each made-up insult marks a few texts only; every text brings words of its own."""
    insults = [f"{a}{b}rbix" for a in "bdfgklmnpr" for b in "aeiou"]
    rows = [(i, f"you {insults[i // 4]} w{i}x w{i}y", 1) for i in range(200)]
    rows += [(1000 + i, f"you see w{i}z and v{i}", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(w, f"look , {w}") for w in insults], "word string, text string")
    assert toxicity.score(asked, grammar).where("toxicity < 0.5").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, toxicity string")
    out = toxicity.score(docs, toxicity.Grammar())
    assert out.columns == docs.columns and out.count() == 0
