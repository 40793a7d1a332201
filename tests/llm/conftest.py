import random

import pytest


@pytest.fixture
def draw():
    return random.Random(11)
