"""Hand-written test sentences with and without PII. All values are synthetic."""

# Guillemets mark the expected PII span. None of the values is in a standard format.
PII_SENTENCES = """Text her on «07700 900123» when you land.
Marta, cell «212 555 0187», is on duty tonight.
The gateway answered from «2001:db8::1» within a second.
You can get hold of the caretaker at «020 7946 0958» most mornings.
Questions? «(415) 555-0132» or drop by the front desk.
Rufen Sie uns an: «030 / 23125 456».
Mon portable : «06 39 98 12 34», à toute heure.
Llame al «612 34 56 78» antes de las ocho.
WhatsApp me, «98765 43210», and I'll send the photos.
Our hotline is «1-800-555-0199» and it never closes.
Lost cat, reward offered, ring «555-0143».
Tel.: «089-99998123»
Fax «617.555.0164», attention accounts.
From abroad dial «0044 113 496 0712».
Her mobile is «0491 570 156» these days.
The Sydney office, «(02) 5550 4321», opens at nine.
Handy «01715550123», bitte erst nach 18 Uhr.
He left a note with «303-555-0178» scribbled on it.
Vermieterin erreichbar unter «044 668 18 23».
celular «(11) 95550-1234», falar com Ana
Call me back on «0161 496 0345», would you?
My phone number is «8085550126».
Write to «sam.lee [at] example [dot] org» for the slides.
Maintainer: «kim (at) example.net»
Bugs go to «helpdesk at example dot com», not to me.
«r.novak{at}mail.example.edu» handles admissions.
Send your CV to «jobs @ example.co.uk» by Friday.
I'm «pat_99 AT example DOT de» on most lists.
The attacker came from «203[.]0[.]113[.]42» twice.
Block «198.51.100[.]7» at the firewall.
Her laptop had «fe80::1ff:fe23:4567:890a» that day.
Logged in as root from «2001:0db8:85a3:0000:0000:8a2e:0370:7334».
It resolves to «2001:db8:aa::53» now.
Try «192 dot 0 dot 2 dot 15» instead.
Charged to «4111.1111.1111.1111», expiring in May.
Amex «3782/822463/10005» was declined.
Kreditkarte «5555.5555.5555.4444»
My card is «4000 1234 5678 9011», I may have mistyped it.""".splitlines()

NON_PII_SENTENCES = """It comes in sizes 250-500-1000 and in three colours.
The treaty held from 1948-2003 without a break.
We met on 2021-03-14 and again on 02.11.2022.
Please call before 12/05/2024 if that suits you.
The city had 12 345 678 inhabitants at the last count.
Revenue reached 4.500.000 EUR in the spring.
Your order 4829175530 has been shipped.
Tracking code 940 011 189 922 shows no movement.
ISBN 978-0-00-000000-2 is out of print.
The log ends at 23:59:58 sharp.
Mix cement, sand and gravel 1:2:4 by volume.
Its hardware address is 00:00:5e:00:53:af.
Upgrade to version 10.0.19045.3803 first.
Pi is roughly 3.14159265 for our purposes.
The summit lies at 46.558611, 8.561944.
The winning numbers were 12 19 27 33 41.
Timestamp 1700000000 marks the cutover.
Part 481-220-7731 replaces the old bracket.
See commit 3f92817465ab for the fix.
In C++ you would write dec::add for that.
Scores were 21-15 18-21 21-19 in the final.
Expect to pay $1250000 for a house there.
Mail it to Springfield, IL 62704-1234.
Doses of 100 200 400 800 were compared.
Invoice 2023-004417 is overdue.
The editions of 1999 2004 2009 2014 differ little.
Lunch is at 12.30 (sharp) in the hall.
Sold 40 shares @ 17.25 yesterday.
The counter rolled over at 4294967295 and stopped.
Pages 1123-1187 cover the proof.""".splitlines()
