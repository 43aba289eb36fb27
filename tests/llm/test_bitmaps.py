import pickle

import numpy as np
from pyspark.sql import functions as F

from skyfold.llm.bitmaps import bitmap, in_bitmap


def test_bitmaps_of_few_keys_are_small_on_their_way_to_tasks(spark):
    keys = bitmap(spark.range(1000).select(F.xxhash64("id").alias("key")), 1 << 26)
    sent = pickle.dumps(keys)
    assert len(sent) < 1 << 16
    there = pickle.loads(sent)
    wanted = np.array([r[0] for r in spark.range(2000).select(F.xxhash64("id")).collect()], np.int64).view(np.uint64)
    assert in_bitmap(there, wanted[:1000]).all() and in_bitmap(there, wanted[1000:]).sum() < 5
