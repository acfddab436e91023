"""Token ids of texts, through a memory of the words already encoded.

Both supported tokenizers cut a text into words before they merge anything, so
a word's ids do not depend on its neighbours. Both also keep a word's letters
apart from the marks after them, so these count as words of their own. Each word
not remembered goes through the tokenizers library, many words to a call; a
text's ids are then the joined ids of its words.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storeledger.llm.common import kept_in_worker

# White space as the tokenizers see it; Python's own class adds four control characters.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_SPACED_WORDS = re.compile(rf"{_SPACE}*{_OTHER}+|{_SPACE}+")
_WORDS = re.compile(rf"{_OTHER}+")
_AFTER_BLANK, _AFTER_BREAK = re.compile(rf" {_OTHER}+"), re.compile(rf"\n{_OTHER}+")
_WORDS_PER_CALL = 100
# White space besides blank and line break, and what only Python takes for it.
_RARE_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
# Letters that are letters in every version of Unicode, so in the tokenizers' tables, too; lower-casing makes more
# than a letter of U+0130.
_LETTER = "[A-Za-zªµºÀ-ÖØ-öø-\u012f\u0131-\u024f]"
_MARKS = r"[!-/:-@\[-`{-~]+"
_WORD_AND_MARKS = re.compile(f"(.*{_LETTER})({_MARKS})", re.DOTALL)


class WordEncoder:
    """Ids as little-endian unsigned 32-bit integers, by one tokenizer file.

    ``spaces`` tells whether the tokenizer keeps white space (byte-level BPE)
    or drops it together with case (word-end BPE).
    """

    def __init__(self, path: str, spaces: bool, remembered: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.spaces, self.remembered = spaces, remembered
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token.removesuffix("</w>"))
        # Words met before and their ids, as columns: they take far less memory than Python's objects.
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.alone = "\n\n" if spaces else ""  # before a piece of text that no white space precedes

    def _marked(self, text: str) -> str | None:
        """The text with one blank between the keys of its words; None where white space is not that simple."""
        if any(c in text for c in _RARE_SPACE) or text.strip(" \n") != text:
            return None
        if not self.spaces:
            # Only A-Z: what the tokenizer's own lower-casing turns into the same word.
            text = text.replace("\n", " ").encode().lower().decode()
            return None if "  " in text else text
        text = text.replace("\n", " \n")
        return None if "  " in text or "\n " in text else f"\n\n{text}"

    def _words(self, text: str) -> list[str]:
        """Keys of the text's words, whatever white space is between them.

        Where white space counts, a key without a line break stands for the
        word after one blank, ``\\n`` and a word for that word after a line
        break, and any other piece of text has two line breaks before it.
        """
        if self.spaces:
            keys = [p[1:] if _AFTER_BLANK.fullmatch(p) else p if _AFTER_BREAK.fullmatch(p) else f"\n\n{p}" for p in _SPACED_WORDS.findall(text)]
        else:
            keys = _WORDS.findall(text.encode().lower().decode())
        apart = []
        for key in keys:
            marked = _WORD_AND_MARKS.fullmatch(key)
            apart += (marked[1], self.alone + marked[2]) if marked else (key,)
        return apart

    def _text(self, word: str) -> str:
        """The piece of text that a key stands for."""
        if not self.spaces:
            return word
        return word[2:] if word.startswith("\n\n") else word if word.startswith("\n") else f" {word}"

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a NULL text counts as empty.

        A special token written out in a text gets its own id, as from the
        tokenizer; such a text is encoded as a whole.
        """
        out, marked, others = [b""] * len(texts), {}, {}
        for i, text in enumerate(texts):
            if not text:
                continue
            if self._names_special(text):
                out[i] = self._encode_whole(text)
            elif (simple := self._marked(text)) is not None:
                marked[i] = simple
            else:
                others[i] = self._words(text)
        apart = pc.replace_substring_regex(
            pa.array(marked.values(), pa.large_string()), f"({_LETTER})({_MARKS})( |$)", rf"\1 {self.alone}\2\3"
        )
        for places, words in (
            (marked, pc.split_pattern(apart, " ")),
            (others, pa.array(others.values(), pa.list_(pa.large_string()))),
        ):
            if places:
                for i, ids in zip(places, self._joined_ids(words), strict=True):
                    out[i] = ids
        return out

    def _joined_ids(self, words: pa.ListArray) -> list[bytes]:
        """The ids of each list of words."""
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return [b""] * len(words)
        # New words' ids stand after the remembered ones.
        places = pc.index_in(coded.dictionary, value_set=self.known)
        new = coded.dictionary.filter(places.is_null())
        found = pa.concat_arrays([self.known_ids, pa.array(self._encode_words(new.to_pylist()), pa.large_binary())])
        places = pc.replace_with_mask(places, places.is_null(), pa.array(range(len(self.known), len(found)), pa.int32()))
        ids = found.take(places.take(coded.indices))
        if room := self.remembered - len(self.known):
            self.known = pa.concat_arrays([self.known, new[:room]])
            self.known_ids = found[: len(self.known)]
        ends, data = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist(), memoryview(ids.buffers()[2])
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]

    def _names_special(self, text: str) -> bool:
        # Words are lower-cased before they are encoded, which may make a special token of other text.
        lower = text if self.spaces else text.lower()
        return any(s in text or s in lower for s in self.special)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, from the tokenizer."""
        out: dict[str, bytes] = {}
        alone = [w for w in words if self.spaces and w.startswith("\n\n")]
        together = [w for w in words if not w.startswith("\n\n")] if alone else words
        for at in range(0, len(together), _WORDS_PER_CALL):
            part = together[at : at + _WORDS_PER_CALL]
            if (ids := self._encode_joined(part)) is None:
                alone += part
            else:
                out.update(zip(part, ids, strict=True))
        texts = list(map(self._text, alone))
        for word, e in zip(alone, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            out[word] = np.array(e.ids, dtype="<u4").tobytes()
        return [out[w] for w in words]

    def _encode_joined(self, words: list[str]) -> list[bytes] | None:
        """Ids of each word from one call, cut where the tokens' bytes reach the words' ends; None if they never do."""
        if self.spaces:
            texts = list(map(self._text, words))
            text, sizes = "".join(texts), [len(t.encode()) for t in texts]
        else:
            text, sizes = " ".join(words), [len(w.lower().encode()) for w in words]
            if not unicodedata.is_normalized("NFC", text):
                return None
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        reached, wanted = np.cumsum(self.lengths[ids]), np.cumsum(sizes)
        ends = np.searchsorted(reached, wanted)
        if not len(ids) or reached[-1] != wanted[-1] or (reached[ends] != wanted).any():
            return None
        raw, cuts = ids.tobytes(), [0, *(4 * (ends + 1)).tolist()]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


@kept_in_worker
def word_encoder(path: str, spaces: bool) -> WordEncoder:
    """The worker's encoder for a file, kept while its tasks encode texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, spaces)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
