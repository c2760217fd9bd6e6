"""An adaptive context-mixing range coder for token ids.

A sequence is split into lanes that advance in lockstep, so each step is a few vectorized operations
on thousands of ids. Every lane has its own 64-bit range coder. All lanes share one model, which
starts untrained and adapts to the steps already coded; the decoder replays the same updates.

The model gives the next id the probability `w0 * P0(id) + w1 * [id = g1] + w2 * [id = g2]`. `P0`
comes from the counts of all ids so far (order 0). `g1` and `g2` are the ids predicted from the
last id (order 1) and the last two (order 2). The weights are learned per *confidence state*: the
confidence of each prediction in its context, and whether the two agree. Only integer arithmetic
is used, so every machine computes the same intervals.
"""

import numpy as np

LANE_LENGTH = 512
MAX_SYMBOLS = 1 << 21
WEIGHT_BITS = 8
ORDER2_BITS = 18
REFRESH_STEPS = 32
MAX_CONFIDENCE = 3
NUM_CONFIDENCE_STATES = 2 * (MAX_CONFIDENCE + 1) ** 2
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1


class _ContextPredictor:
    """Predicts the next id for each context, with a saturating confidence counter.

    Hits increment the counter and misses decrement it. At zero, the prediction is replaced.
    """

    def __init__(self, n_contexts: int) -> None:
        self.table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self.contexts = contexts.astype(np.intp)
        entries = self.table.take(self.contexts)
        self.guess, self.trust = entries >> 2, entries.astype(np.uint8) & MAX_CONFIDENCE

    def learn(self, symbols: np.ndarray) -> np.ndarray:
        hit = symbols == self.guess
        confidence = self.trust + (hit & (self.trust < MAX_CONFIDENCE)).view(np.uint8)
        confidence -= (~hit & (self.trust > 0)).view(np.uint8)
        prediction = self.guess + (confidence == 0) * (symbols - self.guess)
        self.table[self.contexts] = prediction << 2 | confidence
        return hit.view(np.uint8)


class _MixtureModel:
    """Mixture model for all lanes. Call `predict`, then `interval` or `symbol_at`, then `learn`."""

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self.order0_bits = min(max(n_symbols.bit_length() + 5, 12), 22)
        self.bits = self.order0_bits + WEIGHT_BITS
        self.counts = np.ones(n_symbols, np.int64)
        self.order1 = _ContextPredictor(n_symbols)
        self.order2 = _ContextPredictor(1 << ORDER2_BITS)
        # Hit counts per confidence state: neither predictor, order 1 only, order 2 only, both.
        self.outcomes = np.tile([8, 1, 1, 0], NUM_CONFIDENCE_STATES)
        self.last = self.before_last = np.zeros(n_lanes, np.uint32)
        self.steps = 0
        self.recent_symbols = []
        self.recent_outcomes = []
        self._refresh()

    def predict(self) -> None:
        order1, order2 = self.order1, self.order2
        order1.look_up(self.last)
        order2.look_up(
            (self.before_last * 0x2545F491 + self.last) * 0x9E3779B1
            >> (32 - ORDER2_BITS)
        )
        agree = order1.guess == order2.guess
        self.situation = order1.trust * 8 + order2.trust * 2 + agree.view(np.uint8)
        weights = self.weights.take(self.situation)
        weight1, weight2 = weights >> 16, weights & 0xFFFF
        self.weight0 = (1 << WEIGHT_BITS) - weight1 - weight2
        self.peak1, self.peak2 = (
            weight1 << self.order0_bits,
            weight2 << self.order0_bits,
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's probability interval, scaled to 2^bits."""
        pred1 = self.order1.guess
        pred2 = self.order2.guess
        index = symbols.astype(np.intp)
        start = self.weight0 * self.starts.take(index)
        start += self.peak1 * (pred1 < symbols) + self.peak2 * (pred2 < symbols)
        size = self.weight0 * self.sizes.take(index)
        size += self.peak1 * (pred1 == symbols) + self.peak2 * (pred2 == symbols)
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbol_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point.

        Subtracts the probability mass of both predictions, then looks up the order-0 table.
        """
        if self.owners is None:
            dtype = np.min_scalar_type(len(self.sizes))
            self.owners = np.arange(len(self.sizes), dtype=dtype).repeat(self.sizes)
        pred1 = self.order1.guess
        pred2 = self.order2.guess
        offset1 = (
            points
            - self.weight0 * self.starts.take(pred1)
            - self.peak2 * (pred2 < pred1)
        )
        offset2 = (
            points
            - self.weight0 * self.starts.take(pred2)
            - self.peak1 * (pred1 <= pred2)
        )
        points = points - np.minimum(np.maximum(offset1, 0), self.peak1)
        points -= np.minimum(np.maximum(offset2, 0), self.peak2)
        slots = points.view(np.uint32) // self.weight0.view(np.uint32)
        return self.owners.take(slots).astype(np.int32)

    def learn(self, symbols: np.ndarray) -> None:
        hits = self.order1.learn(symbols) + self.order2.learn(symbols) * 2
        self.recent_outcomes.append(self.situation * 4 + hits)
        self.recent_symbols.append(symbols)
        self.before_last, self.last = self.last, symbols.view(np.uint32)
        self.steps += 1
        if self.steps % REFRESH_STEPS == 0 or self.steps.bit_count() == 1:
            self.counts += 4 * _count_frequencies(self.recent_symbols, len(self.counts))
            self.outcomes += _count_frequencies(
                self.recent_outcomes, len(self.outcomes)
            )
            self.recent_symbols, self.recent_outcomes = [], []
            self._refresh()

    def _refresh(self) -> None:
        free_slots = (1 << self.order0_bits) - len(self.counts)
        self.sizes = (1 + self.counts * free_slots // self.counts.sum()).astype(
            np.int32
        )
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.owners = None
        outcomes = self.outcomes.reshape(NUM_CONFIDENCE_STATES, 4)
        probs = outcomes * ((1 << WEIGHT_BITS) - 1) // outcomes.sum(1, keepdims=True)
        self.weights = (probs[:, 1] << 16 | (probs[:, 2] + probs[:, 3])).astype(
            np.int32
        )


def _count_frequencies(arrays: list[np.ndarray], n_bins: int) -> np.ndarray:
    return np.bincount(np.concatenate(arrays), minlength=n_bins)


def lane_count(length: int) -> int:
    """Return the number of lanes for a sequence of the given length."""
    return -(-length // LANE_LENGTH)


def encode(symbols: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of symbols, each less than `n_symbols`.

    Returns the encoded 32-bit words and the number of words in each lane.
    """
    if n_symbols > MAX_SYMBOLS:
        raise ValueError(f"A block cannot hold more than {MAX_SYMBOLS} different ids")
    n_lanes = lane_count(len(symbols))
    n_steps = -(-len(symbols) // n_lanes)
    symbols_by_step = np.resize(symbols, (n_lanes, n_steps)).T.astype(
        np.int32, order="C"
    )
    model = _MixtureModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = ~np.zeros(n_lanes, np.uint64)
    capacity = n_steps + 2
    words = np.zeros(n_lanes * capacity, np.uint32)
    lane_starts = np.arange(n_lanes) * capacity
    cursor = lane_starts.copy()

    for step_symbols in symbols_by_step:
        model.predict()
        start, size = model.interval(step_symbols)
        scale = width >> model.bits
        low = _add_with_carry(low, scale * start, words, cursor)
        width = scale * size
        to_renorm = np.flatnonzero(width <= WORD_MASK)
        lane_low = low.take(to_renorm)
        write_pos = cursor.take(to_renorm)
        words[write_pos], cursor[to_renorm] = lane_low >> WORD_BITS, write_pos + 1
        low[to_renorm], width[to_renorm] = (
            lane_low << WORD_BITS,
            width.take(to_renorm) << WORD_BITS,
        )
        model.learn(step_symbols)

    # Flush one more word to identify a point inside the final interval. If that interval is narrow,
    # pad with a zero word, since the decoder would otherwise read into the next lane.
    words[cursor] = (
        _add_with_carry(low, np.uint64(WORD_MASK), words, cursor) >> WORD_BITS
    )
    lane_lengths = cursor - lane_starts + 1 + (width >> WORD_BITS < 2)
    return (
        words.reshape(n_lanes, capacity)[np.arange(capacity) < lane_lengths[:, None]],
        lane_lengths,
    )


def _add_with_carry(
    low: np.ndarray, increment: np.ndarray, words: np.ndarray, cursor: np.ndarray
) -> np.ndarray:
    """Return `low + increment`, propagating any carry into the words already written."""
    new_low = low + increment
    carry_pos = cursor[new_low < low]
    while len(carry_pos):
        carry_pos -= 1
        words[carry_pos] += 1
        carry_pos = carry_pos[words[carry_pos] == 0]
    return new_low


def decode(
    words: np.ndarray, lane_lengths: np.ndarray, count: int, n_symbols: int
) -> np.ndarray:
    """Decode `count` symbols from the output of `encode`."""
    n_lanes = len(lane_lengths)
    symbols_by_step = np.empty((-(-count // n_lanes), n_lanes), np.int32)
    model = _MixtureModel(n_symbols, n_lanes)
    words = np.append(words, np.zeros(1, words.dtype))
    cursor = np.cumsum(lane_lengths, dtype=np.intp) - lane_lengths
    code = words[cursor].astype(np.uint64) << WORD_BITS | words[cursor + 1]
    width = ~np.zeros(n_lanes, np.uint64)
    cursor += 2

    for step_symbols in symbols_by_step:
        model.predict()
        scale = width >> model.bits
        step_symbols[:] = model.symbol_at((code // scale).astype(np.int32))
        start, size = model.interval(step_symbols)
        code, width = code - scale * start, scale * size
        to_renorm = np.flatnonzero(width <= WORD_MASK)
        read_pos = cursor.take(to_renorm)
        code[to_renorm] = code.take(to_renorm) << WORD_BITS | words.take(read_pos)
        width[to_renorm], cursor[to_renorm] = (
            width.take(to_renorm) << WORD_BITS,
            read_pos + 1,
        )
        model.learn(step_symbols)
    return symbols_by_step.T.ravel()[:count]
