"""Shared constants for images, labels and exports."""

IMAGE_SIDE = 32
CHANNELS = 3
IMAGE_SIZE = IMAGE_SIDE * IMAGE_SIDE * CHANNELS
MAX_PIXEL = 255

FINE_CLASSES = 100
COARSE_CLASSES = 20
CLASS_COUNTS = {"coarse": COARSE_CLASSES, "fine": FINE_CLASSES}

TRAIN = "train"
TEST = "test"

# Status of a row that passed validation. Any other status is the failure reason.
OK = "ok"

# Subdirectories under each split directory of an export.
IMAGES_FOLDER = "images"
CSV_LABEL_FOLDERS = {"coarse": "coarseLabels", "fine": "fineLabels"}
PICKLE_LABEL_FOLDER = "labels"


def get_class_count(label_kind: str) -> int:
    """Return the number of classes for ``"fine"`` or ``"coarse"`` labels."""
    if label_kind not in CLASS_COUNTS:
        raise ValueError(
            f"label kind must be one of {sorted(CLASS_COUNTS)}, not {label_kind!r}"
        )
    return CLASS_COUNTS[label_kind]


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` unless every given setting is positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
