"""What an image file stores, read from its bytes alone: whether it is complete, and how many channels it has."""

from __future__ import annotations

import re
import struct
import zlib

#: In the pixels of a JPEG file, FF is followed by 00 or a restart mark, so this only finds the next segment.
_JPEG_MARK = re.compile(rb"\xff+([\xc0-\xcf\xd8-\xfe])")
_JPEG_END, _JPEG_PIXELS = 0xD9, 0xDA
#: Marks of the segments that describe the picture: all of C0 to CF but tables and extensions.
_JPEG_FRAMES = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}

#: Channels by PNG colour type; a palette is one channel of indices.
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def stored_channels(content: bytes) -> int | None:
    """Channels that a complete JPEG, PNG or BMP file stores; None for anything else, cut-off files included.

    Transparency counts as a channel, and so does a palette.
    """
    for start, read in ((b"\xff\xd8", _jpeg), (b"\x89PNG\r\n\x1a\n", _png), (b"BM", _bmp)):
        if content.startswith(start):
            return read(content)
    return None


def _jpeg(content: bytes) -> int | None:
    at, channels, has_pixels = 2, None, False
    while found := _JPEG_MARK.search(content, at):
        mark, at = found[1][0], found.end()
        if mark == _JPEG_END:
            return channels if has_pixels else None
        if mark in _JPEG_FRAMES:
            channels = int.from_bytes(content[at + 7:at + 8], "big")
        has_pixels |= mark == _JPEG_PIXELS
        at += int.from_bytes(content[at:at + 2], "big")
    return None


def _png(content: bytes) -> int | None:
    at, channels = 8, None
    while at + 12 <= len(content):
        size, kind = struct.unpack_from(">I4s", content, at)
        body, check = content[at + 8:at + 8 + size], content[at + 8 + size:at + 12 + size]
        if len(check) < 4 or int.from_bytes(check, "big") != zlib.crc32(kind + body):
            return None
        if kind == b"IHDR":
            channels = _PNG_CHANNELS.get(body[9]) if size == 13 else None
        elif kind == b"tRNS" and channels:
            channels += 1
        elif kind == b"IEND":
            return channels
        at += 12 + size
    return None


def _bmp(content: bytes) -> int | None:
    if len(content) < 34:
        return None
    total, _, first_pixel, header = struct.unpack_from("<4I", content, 2)
    width, height, _, bits = struct.unpack_from("<2H2H" if header == 12 else "<2i2H", content, 18)
    packed = header > 12 and struct.unpack_from("<I", content, 30)[0] in (1, 2)
    if width <= 0 or height == 0:
        return None
    needed = total if packed else first_pixel + (width * bits + 31) // 32 * 4 * abs(height)
    if len(content) < needed:
        return None
    return {16: 3, 24: 3, 32: 4}.get(bits, 1)
