"""Batch inference with a user-supplied language model inside Spark tasks."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CompletionFn = Callable[[list[str]], Sequence[str | None]]


@dataclass(frozen=True)
class TextGenerator:
    """Wraps a language model. ``load`` runs once per task and returns a function that maps prompts to responses.

    Calls that raise are retried with exponential backoff, and the job fails once all attempts are exhausted. With
    ``fall_back``, those prompts get null responses instead, which jobs replace with fallback text and flag.
    """

    load: Callable[[], CompletionFn]
    prompts_per_call: int = 32
    attempts: int = 3
    first_pause_seconds: float = 1.0
    fall_back: bool = False

    def answer(self, prompt: Column | str) -> Column:
        """Generate a response for each prompt. Materialize the result before reusing it."""

        @F.pandas_udf("string")
        def generate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = self.load()
            chunk_size = self.prompts_per_call
            for batch in batches:
                prompts = batch.tolist()
                chunks = (
                    self._call(model, prompts[i : i + chunk_size])
                    for i in range(0, len(prompts), chunk_size)
                )
                yield pd.Series(
                    [response for chunk in chunks for response in chunk], dtype=object
                )

        return generate.asNondeterministic()(prompt)

    def _call(self, model: CompletionFn, prompts: list[str]) -> Sequence[str | None]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                responses = model(prompts)
            except Exception:
                if attempt + 1 == self.attempts and not self.fall_back:
                    raise
                logging.getLogger(__name__).warning(
                    "model call %d failed", attempt + 1, exc_info=True
                )
                continue
            if len(responses) != len(prompts):
                raise ValueError(
                    f"the model gave {len(responses)} answers to {len(prompts)} prompts"
                )
            return responses
        return [None] * len(prompts)
