"""Helpers for counting model loads and inference calls on executors."""

import os

from moodtape.models.classifiers import PythonClassifier


class FileCounter:
    """A file-backed counter that a model cached across tasks can still increment."""

    def __init__(self, path):
        self.path = path
        path.touch()

    def add(self, amount):
        with self.path.open("a") as file:
            file.write(f"{os.getpid()}\n" * amount)

    @property
    def processes(self):
        return self.path.read_text().split()

    @property
    def value(self):
        return len(self.processes)


def make_counting_classifier(load_counter, call_counter, batch_size=None):
    """Build a stub classifier that labels a text with its first word and raises if the text contains "boom"."""

    def classify(text):
        call_counter.add(1)
        if "boom" in text:
            raise RuntimeError("cannot read this")
        return text.split()[0], 0.9

    def load_model():
        load_counter.add(1)
        return (
            (lambda texts: [classify(text) for text in texts])
            if batch_size
            else classify
        )

    return PythonClassifier(load_model, batch_size)
