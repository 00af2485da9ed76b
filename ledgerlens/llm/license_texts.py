"""Known license texts and notices, by SPDX identifier.

Short texts stand here without their copyright lines, long ones in ``license_files``.
"""

from __future__ import annotations

import re
from importlib import resources

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

ZERO_BSD_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted."""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

# Copies of the GNU licenses give the address that the Free Software Foundation had at the time.
_ADDRESS = re.compile(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA")
_OTHER_ADDRESSES = ("51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
                    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA", "675 Mass Ave, Cambridge, MA 02139, USA")
# What follows these lines tells how to apply the license, and is often left out.
_END_OF_TERMS = re.compile(r"^\s*END OF TERMS AND CONDITIONS\s*$", re.MULTILINE)
# Creative Commons puts remarks around the license itself, which starts with this title.
_CC_TITLE = re.compile(r"^Creative Commons Attribution\S* 4\.0 International Public\s+License$", re.MULTILINE)
_CC_REMARKS = re.compile(r"^=+\s+Creative Commons is not a party to its public", re.MULTILINE)


def full_texts(name: str) -> list[str]:
    """The text in ``license_files`` and the shorter or older forms in which it is handed on."""
    whole = resources.files(__package__).joinpath("license_files", f"{name}.txt").read_text("utf-8")
    forms = [whole]
    if end := _END_OF_TERMS.search(whole):
        forms += [whole[:end.end()], whole[:end.start()]]
    if title := _CC_TITLE.search(whole):
        forms += [whole[title.start():], whole[title.start():_CC_REMARKS.search(whole).start()]]
    return list(dict.fromkeys(forms + [_ADDRESS.sub(address, form) for form in forms for address in _OTHER_ADDRESSES]))


LICENSES = {
    "0BSD": [ZERO_BSD_GRANT + "\n\n" + ISC_DISCLAIMER, "BSD Zero Clause License\n" + ZERO_BSD_GRANT + "\n" + ISC_DISCLAIMER],
    "Apache-2.0": [*full_texts("Apache-2.0"), "Licensed under the Apache License, Version 2.0."],
    "BSD-2-Clause": [BSD_CONDITIONS + BSD_DISCLAIMER, "BSD 2-Clause License\n" + BSD_CONDITIONS + BSD_DISCLAIMER,
                     "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
                     "BSD 3-Clause License\n" + BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
                     "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": [*full_texts("CC-BY-4.0"), "Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": [*full_texts("CC-BY-SA-4.0"), "Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": full_texts("CC0-1.0"),
    "GPL-2.0": [*full_texts("GPL-2.0"), "This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [*full_texts("GPL-3.0"), "This work is licensed under the GNU General Public License, version 3."],
    "ISC": [ISC_GRANT + "\n\n" + ISC_DISCLAIMER, "ISC License\n" + ISC_GRANT + "\n" + ISC_DISCLAIMER],
    "LGPL-2.0": full_texts("LGPL-2.0"),
    "LGPL-2.1": full_texts("LGPL-2.1"),
    "LGPL-3.0": full_texts("LGPL-3.0"),
    "MIT": [MIT, "MIT License\n" + MIT, "The MIT License (MIT)\n" + MIT, "Released under the MIT License.",
            "Licensed under the MIT License."],
    "MPL-1.1": full_texts("MPL-1.1"),
    "MPL-2.0": full_texts("MPL-2.0"),
    "Zlib": [ZLIB, "zlib License\n" + ZLIB],
}
