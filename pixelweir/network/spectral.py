"""Frequency-domain convolution for inputs with many channels (Mathieu, Henaff and LeCun, 2014).

On a 16x16 feature map, mixing the channels once per frequency takes a ninth of the multiplications
that 5x5 patches need. The maps are small enough that the DFTs are fastest as plain matrix products,
with real and imaginary parts in separate rows.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from pixelweir.network.layers import KERNEL_RADIUS, KERNEL_SIZE, LayerResult


class _Transform(NamedTuple):
    """Matrices of a separable 2D DFT: ``down`` is the vertical pass, ``across`` the horizontal."""

    down: np.ndarray
    across: np.ndarray

    def rows(self, maps: np.ndarray) -> np.ndarray:
        side = len(maps)
        return (self.down @ maps.reshape(side, -1)).reshape(
            len(self.down) // 2, 2 * side, -1
        )

    def transposed_rows(self, rows: np.ndarray, channels: int) -> np.ndarray:
        side = self.down.shape[1]
        return (self.down.T @ rows.reshape(len(self.down), -1)).reshape(
            side, side, -1, channels
        )


@cache
def _build_transforms(
    side: int, dtype: np.dtype
) -> tuple[_Transform, _Transform, _Transform]:
    """Build the DFTs for feature maps and filters, and the transposed inverse for their products.

    The period is just long enough to avoid circular wrap-around in the result. Real inputs need
    only half of the frequency rows because of conjugate symmetry.
    """
    period = side + KERNEL_RADIUS
    complex_units = np.array([1, 1j])
    row_freqs = np.arange(period // 2 + 1)

    def dft_matrix(positions):
        return np.exp(-2j * np.pi / period * np.outer(np.arange(period), positions))

    def as_real(values, num_rows):
        return (
            np.stack([values.real, values.imag], axis=1)
            .reshape(num_rows, -1)
            .astype(dtype)
        )

    def build_forward(dft):
        component_dft = dft[:, None] * complex_units[:, None]
        return _Transform(
            as_real(dft[row_freqs], 2 * len(row_freqs)),
            as_real(component_dft, 2 * period),
        )

    pixel_dft = dft_matrix(np.arange(side))
    scale = np.where(2 * row_freqs % period == 0, 1, 2)[:, None] / period**2
    product_idft = (
        pixel_dft.conj()[:, None] * np.kron(complex_units, complex_units)[:, None]
    )
    inverse = _Transform(
        as_real(scale * pixel_dft[row_freqs], 2 * len(row_freqs)),
        as_real(product_idft.reshape(-1, side), 4 * period),
    )
    return (
        build_forward(pixel_dft),
        build_forward(dft_matrix(KERNEL_RADIUS - np.arange(KERNEL_SIZE))),
        inverse,
    )


def filter_spectrum(filters: np.ndarray, side: int) -> np.ndarray:
    """Precompute the filter spectrum that ``convolve`` needs for maps of the given side length."""
    _, filter_transform, _ = _build_transforms(side, filters.dtype)
    spectrum = filter_transform.across @ filter_transform.rows(filters)
    return spectrum.reshape(len(spectrum), -1, 2, *filters.shape[2:])


def convolve(maps: np.ndarray, spectrum: np.ndarray) -> LayerResult:
    """Convolve one frequency row at a time so that intermediate results stay in CPU cache."""
    side, _, batch_size, in_channels = maps.shape
    out_channels = spectrum.shape[-1]
    map_transform, filter_transform, inverse = _build_transforms(side, maps.dtype)

    def allocate_rows(num_positions, num_values):
        return np.empty((len(spectrum), 2 * num_positions, num_values), maps.dtype)

    def transform_row(transform, row, channels):
        return (transform.across @ row).reshape(
            spectrum.shape[1], -1, 2 * batch_size, channels
        )

    def transform_row_transposed(transform, values, out):
        np.matmul(
            transform.across.T, values.reshape(len(transform.across), -1), out=out
        )

    input_spectra = []
    output_rows = allocate_rows(side, batch_size * out_channels)
    for i, row in enumerate(map_transform.rows(maps)):
        input_spectra.append(transform_row(map_transform, row, in_channels))
        transform_row_transposed(
            inverse, input_spectra[i] @ spectrum[i], output_rows[i]
        )

    def backward(grad_output):
        grad_input = allocate_rows(side, batch_size * in_channels)
        grad_filters = allocate_rows(KERNEL_SIZE, in_channels * out_channels)
        for i, row in enumerate(inverse.rows(grad_output)):
            grad_products = transform_row(inverse, row, out_channels)
            grad_components = grad_products @ spectrum[i].mT
            transform_row_transposed(
                map_transform,
                grad_components[:, 0] + grad_components[:, 1],
                grad_input[i],
            )
            transform_row_transposed(
                filter_transform, input_spectra[i].mT @ grad_products, grad_filters[i]
            )
        grad_input = map_transform.transposed_rows(grad_input, in_channels)
        return grad_input, filter_transform.transposed_rows(grad_filters, out_channels)

    return inverse.transposed_rows(output_rows, out_channels), backward
