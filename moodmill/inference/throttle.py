"""Client-side adaptive throttling, based on "Handling Overload" in the book Site Reliability Engineering."""

import logging
from collections import deque
from random import random
from time import monotonic, sleep

from moodmill.functions.calls import OVERLOAD_RATIO

WINDOW_SECS = 60

_log = logging.getLogger(__name__)


class Throttle:
    """Delays a single task's calls with a probability that increases with its recent rejection rate."""

    def __init__(self, delay_secs: float):
        self._delay_secs = delay_secs
        self._recent: deque[tuple[float, int, int]] = deque()
        self._calls = 0
        self._accepted = 0

    def record(self, calls: int, accepted: int) -> None:
        """Record the number of `calls` just made and how many the service `accepted`."""
        self._recent.append((monotonic(), calls, accepted))
        self._calls += calls
        self._accepted += accepted

    def probability(self) -> float:
        """Return the current throttling probability, based on the calls in the last `WINDOW_SECS`."""
        window_start = monotonic() - WINDOW_SECS
        while self._recent and self._recent[0][0] < window_start:
            _, calls, accepted = self._recent.popleft()
            self._calls -= calls
            self._accepted -= accepted
        return max(
            0.0, (self._calls - OVERLOAD_RATIO * self._accepted) / (self._calls + 1)
        )

    def wait(self) -> float:
        """Sleep while the service appears overloaded, and return the total delay in seconds."""
        waited_secs = 0.0
        while random() < self.probability() and self._delay_secs:
            _log.info(
                "The model is overloaded; holding back for %s s", self._delay_secs
            )
            sleep(self._delay_secs)
            waited_secs += self._delay_secs
        return waited_secs
