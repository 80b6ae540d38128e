"""Vectors linked in a chain. They are made up for the test."""

import math
import random

from ledgerwatch.llm.embedding_links import near_duplicate_vectors


def test_a_chain_is_one_component_whatever_the_order_of_its_ids(spark):
    rng, rows, want = random.Random(1), [], {}
    ids = list(range(400))
    rng.shuffle(ids)
    for label in range(40):
        chain = [1000 + label * 4 + k for k in (0, 2, 3, 1)] if label == 0 else ids[label * 10 - 10 : label * 10]
        for step, i in enumerate(chain):
            rows.append((i, [math.cos(math.radians(10 * step)), math.sin(math.radians(10 * step))], label))
            want[i] = (min(chain), 1 if step in (0, len(chain) - 1) else 2)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert {r.vec_id: (r.component_id, r.n_links) for r in near_duplicate_vectors(vectors).collect()} == want
